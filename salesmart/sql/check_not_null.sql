SELECT 'not_null:total_amount' AS "check", 'fact_sales' AS table_name,
       CAST(count(*) FILTER (WHERE total_amount IS NULL) AS DOUBLE) AS observed,
       count(*) FILTER (WHERE total_amount IS NULL) = 0 AS passed
FROM fact_sales
UNION ALL
SELECT 'not_null:region_id', 'fact_sales', CAST(count(*) FILTER (WHERE region_id IS NULL) AS DOUBLE),
       count(*) FILTER (WHERE region_id IS NULL) = 0
FROM fact_sales
