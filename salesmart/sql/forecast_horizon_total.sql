, series AS (SELECT 1 AS k, CAST(strptime(year_month || '-01', '%Y-%m-%d') AS DATE) AS date, CAST(total_revenue AS DOUBLE) AS y FROM agg_monthly_kpis WHERE year_month < '2024-07')
-- FORECASTS
SELECT CAST(count(*) AS BIGINT) AS months, sum(predicted_revenue) AS total_predicted, sum(lower_ci) AS total_lower,
       sum(upper_ci) AS total_upper
FROM forecasts WHERE model = 'Ensemble' HAVING count(*) > 0
