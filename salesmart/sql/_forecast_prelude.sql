-- The four forecasts of every series k, from a CTE series(k, date, y) with one row
-- per month that has sales; six steps, window 3, band 0.10.
, fx AS (
  SELECT k, date, y, CAST(row_number() OVER (PARTITION BY k ORDER BY date) - 1 AS DOUBLE) AS x FROM series
), fit AS (
  SELECT k, list(y ORDER BY date) AS a0, list(struct_pack(d := date, y := y) ORDER BY date) AS hist,
         count(*) AS n, max(date) AS last, avg(y) AS mu,
         CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
         CASE WHEN count(*) > 1 THEN regr_intercept(y, x) END AS intercept
  FROM fx GROUP BY k
), ma AS (
  SELECT *, list_append(a0, list_avg(a0[-3:])) AS a1 FROM fit
), ma2 AS (SELECT *, list_append(a1, list_avg(a1[-3:])) AS a2 FROM ma),
ma3 AS (SELECT *, list_append(a2, list_avg(a2[-3:])) AS a3 FROM ma2),
ma4 AS (SELECT *, list_append(a3, list_avg(a3[-3:])) AS a4 FROM ma3),
ma5 AS (SELECT *, list_append(a4, list_avg(a4[-3:])) AS a5 FROM ma4),
ma6 AS (SELECT *, list_append(a5, list_avg(a5[-3:])) AS a6 FROM ma5),
steps AS (
  SELECT m.*, h, CAST(last + to_months(CAST(h AS INTEGER)) AS DATE) AS target
  FROM ma6 m, range(1, 7) t(h)
), preds AS (
  SELECT k, target AS date, strftime(target, '%Y-%m') AS year_month, slope, intercept,
         a6[n + h] AS p_ma,
         intercept + slope * (n + h - 1) AS p_lin,
         coalesce(list_filter(hist, lambda e: month(e.d) = month(target))[-1].y, mu) AS p_naive
  FROM steps
), forecasts AS (
  SELECT k, date, year_month, p_ma AS predicted_revenue, 'Moving Average (3M)' AS model,
         CAST(NULL AS DOUBLE) AS slope, CAST(NULL AS DOUBLE) AS intercept,
         CAST(NULL AS DOUBLE) AS lower_ci, CAST(NULL AS DOUBLE) AS upper_ci FROM preds
  UNION ALL SELECT k, date, year_month, p_lin, 'Linear Regression', slope, intercept, NULL, NULL FROM preds
  UNION ALL SELECT k, date, year_month, p_naive, 'Seasonal Naive', NULL, NULL, NULL, NULL FROM preds
  UNION ALL SELECT k, date, year_month, (p_ma + p_lin + p_naive) / 3, 'Ensemble', NULL, NULL,
                   (p_ma + p_lin + p_naive) / 3 * 0.9, (p_ma + p_lin + p_naive) / 3 * 1.1 FROM preds
)
