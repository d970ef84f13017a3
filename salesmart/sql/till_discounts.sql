SELECT strftime(c.date, '%Y-%m') AS year_month, c.region, c.product_category,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(c.total_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(f.total_amount) AS DECIMAL(28,2)) AS charged,
       CAST(count(*) FILTER (f.total_amount < c.total_amount) AS BIGINT) AS discounted_orders,
       CAST(sum(greatest(c.total_amount - f.total_amount, 0)) AS DECIMAL(28,2)) AS discount,
       CAST(count(*) FILTER (f.total_amount > c.total_amount) AS BIGINT) AS surcharged_orders,
       CAST(sum(greatest(f.total_amount - c.total_amount, 0)) AS DECIMAL(28,2)) AS surcharge
FROM clean_rows c JOIN firsts f ON f.transaction_id IS NOT DISTINCT FROM c.transaction_id
GROUP BY ALL
