, series AS (SELECT region_name AS k, CAST(strptime(year_month || '-01', '%Y-%m-%d') AS DATE) AS date,
                    CAST(revenue AS DOUBLE) AS y FROM agg_region_performance WHERE year_month < '2024-07')
-- FORECASTS
SELECT k AS region_name, date, year_month, predicted_revenue, model, slope, intercept, lower_ci, upper_ci FROM forecasts
