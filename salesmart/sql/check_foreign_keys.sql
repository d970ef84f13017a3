, o AS (
  SELECT 'fk_date' AS c, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)) AS n FROM fact_sales f
  UNION ALL SELECT 'fk_customer', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id)) FROM fact_sales f
  UNION ALL SELECT 'fk_product', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_id = f.product_id)) FROM fact_sales f
  UNION ALL SELECT 'fk_region', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_region d WHERE d.region_id = f.region_id)) FROM fact_sales f
)
SELECT c AS "check", 'fact_sales' AS table_name, CAST(n AS DOUBLE) AS observed, n = 0 AS passed FROM o
