SELECT 'avg_order_value' AS "check", 'fact_sales' AS table_name, avg(CAST(total_amount AS DOUBLE)) AS observed,
       coalesce(avg(CAST(total_amount AS DOUBLE)) > 25 AND avg(CAST(total_amount AS DOUBLE)) < 2000, false) AS passed
FROM fact_sales
