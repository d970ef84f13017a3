, s AS (
  SELECT (SELECT sum(total_amount) FROM fact_sales) AS r,
         (SELECT sum(total_revenue) FROM agg_monthly_kpis) AS m,
         (SELECT sum(f.total_amount) FROM fact_sales f JOIN dim_products p ON p.product_id = f.product_id) AS p,
         (SELECT sum(revenue) FROM agg_region_performance) AS g
)
SELECT 'revenue_vs_monthly' AS "check", 'agg_monthly_kpis' AS table_name,
       CAST(abs(coalesce(r, 0) - coalesce(m, 0)) AS DOUBLE) AS observed, abs(coalesce(r, 0) - coalesce(m, 0)) < 0.005 AS passed FROM s
UNION ALL SELECT 'revenue_vs_products', 'dim_products', CAST(abs(coalesce(r, 0) - coalesce(p, 0)) AS DOUBLE), abs(coalesce(r, 0) - coalesce(p, 0)) < 0.005 FROM s
UNION ALL SELECT 'revenue_vs_regions', 'agg_region_performance', CAST(abs(coalesce(r, 0) - coalesce(g, 0)) AS DOUBLE), abs(coalesce(r, 0) - coalesce(g, 0)) < 0.05 FROM s
