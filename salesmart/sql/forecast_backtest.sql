, known AS (
  SELECT *, row_number() OVER (PARTITION BY region_name ORDER BY year_month) AS i, count(*) OVER (PARTITION BY region_name) AS n
  FROM (SELECT NULL AS region_name, year_month, CAST(total_revenue AS DOUBLE) AS y FROM agg_monthly_kpis
        UNION ALL SELECT region_name, year_month, CAST(revenue AS DOUBLE) FROM agg_region_performance)
  WHERE year_month < '2024-07'
), series AS (
  SELECT struct_pack(region := region_name, cut := cut) AS k, CAST(strptime(year_month || '-01', '%Y-%m-%d') AS DATE) AS date, y
  FROM known, range(12, 1000) t(cut) WHERE cut < n AND i <= cut
)
-- FORECASTS
, errors AS (
  SELECT f.k.region AS region_name, model, count(*) AS forecasts, avg(abs(predicted_revenue - y)) AS mae,
         avg(abs(predicted_revenue - y) / y) * 100 AS mape_pct, avg(predicted_revenue - y) AS bias,
         list_position(['Moving Average (3M)', 'Linear Regression', 'Seasonal Naive', 'Ensemble'], model) AS place
  FROM forecasts f JOIN known a ON a.region_name IS NOT DISTINCT FROM f.k.region AND a.year_month = f.year_month
  GROUP BY ALL
), near AS (SELECT *, mape_pct <= min(mape_pct) OVER (PARTITION BY region_name) + 0.000001 AS tied FROM errors)
SELECT region_name, model, forecasts, mae, mape_pct, bias,
       tied AND place = min(CASE WHEN tied THEN place END) OVER (PARTITION BY region_name) AS best
FROM near
