SELECT CAST(date_trunc('month', date) AS DATE) AS month, product_category,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue, CAST(sum(profit) AS DECIMAL(31,4)) AS profit
FROM sales_transactions GROUP BY 1, 2
