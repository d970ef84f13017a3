, u AS (
  SELECT 'fact_sales' AS t, count(*) - count(DISTINCT struct_pack(k := transaction_id)) AS n FROM fact_sales
  UNION ALL SELECT 'dim_customers', count(*) - count(DISTINCT struct_pack(k := customer_id)) FROM dim_customers
  UNION ALL SELECT 'dim_products', count(*) - count(DISTINCT struct_pack(k := product_id)) FROM dim_products
  UNION ALL SELECT 'dim_date', count(*) - count(DISTINCT struct_pack(k := date_key)) FROM dim_date
  UNION ALL SELECT 'dim_region', count(*) - count(DISTINCT struct_pack(k := region_id)) FROM dim_region
  UNION ALL SELECT 'agg_monthly_kpis', count(*) - count(DISTINCT struct_pack(k := year_month)) FROM agg_monthly_kpis
  UNION ALL SELECT 'agg_category_performance', count(*) - count(DISTINCT struct_pack(k := year_month, c := category)) FROM agg_category_performance
  UNION ALL SELECT 'agg_region_performance', count(*) - count(DISTINCT struct_pack(k := year_month, r := region_name)) FROM agg_region_performance
)
SELECT 'unique' AS "check", t AS table_name, CAST(n AS DOUBLE) AS observed, n = 0 AS passed FROM u
