-- Straight from the clean lines: one group per year-month and category.
SELECT any_value(year) AS year, any_value(month) AS month, any_value(month_name) AS month_name, product_category AS category,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue, count(transaction_id) AS orders
FROM enriched GROUP BY year_month, product_category
