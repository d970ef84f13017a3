, r AS (
  SELECT 'positive_total' AS c, 'fact_sales' AS t, count(*) FILTER (WHERE total_amount <= 0) AS n FROM fact_sales
  UNION ALL SELECT 'positive_quantity', 'fact_sales', count(*) FILTER (WHERE quantity <= 0) FROM fact_sales
  UNION ALL SELECT 'date_in_range', 'fact_sales', count(*) FILTER (WHERE date_key < DATE '2021-01-01' OR date_key > DATE '2024-12-31') FROM fact_sales
  UNION ALL SELECT 'age_in_range', 'dim_customers', count(*) FILTER (WHERE age < 18 OR age > 64) FROM dim_customers
  UNION ALL SELECT 'positive_price', 'dim_products', count(*) FILTER (WHERE price_per_unit <= 0) FROM dim_products
)
SELECT c AS "check", t AS table_name, CAST(n AS DOUBLE) AS observed, n = 0 AS passed FROM r
