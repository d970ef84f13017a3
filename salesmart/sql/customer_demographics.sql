-- From the customers' own lines; the first line decides gender and age.
SELECT customer_id, any_value(gender) AS gender, any_value(age) AS age, any_value(age_group) AS age_group, region,
       count(transaction_id) AS total_orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_spent,
       sum(total_amount)::DOUBLE / count(transaction_id) AS avg_order_value, max(date) AS last_purchase_date
FROM sales_transactions GROUP BY customer_id, region
