, series AS (SELECT 1 AS k, CAST(strptime(year_month || '-01', '%Y-%m-%d') AS DATE) AS date, CAST(total_revenue AS DOUBLE) AS y FROM agg_monthly_kpis WHERE year_month < '2024-07')
-- FORECASTS
SELECT year_month, model, predicted_revenue, lower_ci, upper_ci FROM forecasts
