, has AS (
  SELECT DISTINCT customer_id, product_category AS category FROM clean_rows
  WHERE customer_id IS NOT NULL AND product_category IS NOT NULL
), sizes AS (SELECT category, count(*) AS n FROM has GROUP BY category)
SELECT a.category, b.category AS other_category, count(*) AS customers, s.n AS category_customers,
       count(*) / s.n * 100 AS confidence_pct,
       (count(*) / s.n) / (o.n / (SELECT count(DISTINCT customer_id) FROM has)) AS lift
FROM has a JOIN has b ON a.customer_id = b.customer_id AND a.category <> b.category
JOIN sizes s ON s.category = a.category JOIN sizes o ON o.category = b.category
GROUP BY a.category, b.category, s.n, o.n
