SELECT CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue, CAST(sum(profit) AS DECIMAL(31,4)) AS profit,
       CAST(sum(profit) AS DOUBLE) / CAST(sum(total_amount) AS DOUBLE) * 100 AS margin_pct,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS revenue_per_transaction,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers, CAST(sum(quantity) AS BIGINT) AS units
FROM sales_transactions
