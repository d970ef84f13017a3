, series AS (SELECT category AS k, CAST(strptime(year_month || '-01', '%Y-%m-%d') AS DATE) AS date,
                    CAST(revenue AS DOUBLE) AS y FROM agg_category_performance WHERE year_month < '2024-07')
-- FORECASTS
SELECT k AS category, date, year_month, predicted_revenue, model, slope, intercept, lower_ci, upper_ci FROM forecasts
