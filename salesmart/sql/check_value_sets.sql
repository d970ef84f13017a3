, series AS (SELECT 1 AS k, CAST(strptime(year_month || '-01', '%Y-%m-%d') AS DATE) AS date, CAST(total_revenue AS DOUBLE) AS y
             FROM agg_monthly_kpis WHERE year_month < '2024-07'),
expected_categories AS (
  -- The expected product categories, as the cleaned feed spells them.
  SELECT unnest(['Beauty', 'Clothing', 'Décor', 'Electronics', 'Grocery', 'Home & Kitchen', 'Men''S Footwear', 'Sports', 'Toys']) AS v
), expected_models AS (
  SELECT unnest(['Moving Average (3M)', 'Linear Regression', 'Seasonal Naive', 'Ensemble']) AS v
)
-- FORECASTS
, cats AS (SELECT DISTINCT category AS v FROM dim_products),
regs AS (SELECT DISTINCT region_name AS v FROM agg_region_performance),
dregs AS (SELECT DISTINCT region_name AS v FROM dim_region),
mods AS (SELECT DISTINCT model AS v FROM forecasts),
d AS (
  SELECT 'categories' AS c, 'dim_products' AS t,
         (SELECT count(*) FROM (SELECT v FROM cats EXCEPT SELECT v FROM expected_categories))
       + (SELECT count(*) FROM (SELECT v FROM expected_categories EXCEPT SELECT v FROM cats)) AS n
  UNION ALL SELECT 'regions', 'agg_region_performance',
         (SELECT count(*) FROM (SELECT v FROM regs EXCEPT SELECT v FROM dregs))
       + (SELECT count(*) FROM (SELECT v FROM dregs EXCEPT SELECT v FROM regs))
  UNION ALL SELECT 'forecast_models', 'forecast_all_models',
         (SELECT count(*) FROM (SELECT v FROM mods EXCEPT SELECT v FROM expected_models))
       + (SELECT count(*) FROM (SELECT v FROM expected_models EXCEPT SELECT v FROM mods))
  UNION ALL SELECT 'genders', 'dim_customers',
         (SELECT count(DISTINCT gender) FROM dim_customers WHERE gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Other'))
)
SELECT c AS "check", t AS table_name, CAST(n AS DOUBLE) AS observed, n = 0 AS passed FROM d
