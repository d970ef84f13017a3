SELECT region, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT customer_id) AS DOUBLE) / (SELECT count(DISTINCT customer_id) FROM sales_transactions) * 100 AS share_pct
FROM sales_transactions GROUP BY region
