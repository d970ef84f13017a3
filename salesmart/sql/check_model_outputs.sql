, series AS (SELECT 1 AS k, CAST(strptime(year_month || '-01', '%Y-%m-%d') AS DATE) AS date, CAST(total_revenue AS DOUBLE) AS y
             FROM agg_monthly_kpis WHERE year_month < '2024-07'),
m AS (
  SELECT r.region_name, d.month, sum(f.total_amount) AS revenue
  FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key JOIN dim_region r ON r.region_id = f.region_id
  WHERE d.year = 2023 GROUP BY r.region_name, d.month
), si AS (
  SELECT round_even(CAST(revenue AS DOUBLE) / avg(CAST(revenue AS DOUBLE)) OVER (PARTITION BY region_name) * 100 * 100, 0) / 100 AS seasonal_index FROM m
)
-- FORECASTS
SELECT 'positive_predictions' AS "check", 'forecast_all_models' AS table_name,
       CAST(count(*) FILTER (WHERE NOT coalesce(predicted_revenue > 0, false)) AS DOUBLE) AS observed,
       count(*) FILTER (WHERE NOT coalesce(predicted_revenue > 0, false)) = 0 AS passed FROM forecasts
UNION ALL
SELECT 'band_order', 'forecast_all_models',
       CAST(count(*) FILTER (WHERE model = 'Ensemble' AND NOT coalesce(lower_ci < upper_ci, false)) AS DOUBLE),
       count(*) FILTER (WHERE model = 'Ensemble' AND NOT coalesce(lower_ci < upper_ci, false)) = 0 FROM forecasts
UNION ALL
SELECT 'positive_seasonal_index', 'region_seasonal_index',
       CAST(count(*) FILTER (WHERE NOT coalesce(seasonal_index > 0, false)) AS DOUBLE),
       count(*) FILTER (WHERE NOT coalesce(seasonal_index > 0, false)) = 0 FROM si
