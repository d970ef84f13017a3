, product_months AS (
  SELECT region, product_category, price_per_unit, date_trunc('month', date)::DATE AS date, sum(quantity) AS units
  FROM clean_rows WHERE date < DATE '2024-07-01' GROUP BY ALL
), spans AS (
  SELECT region, product_category, price_per_unit, min(date) AS first, (SELECT max(date) FROM product_months) AS last
  FROM product_months WHERE region IS NOT NULL AND product_category IS NOT NULL GROUP BY ALL
), calendar AS (
  SELECT region, product_category, price_per_unit, unnest(generate_series(first, last, INTERVAL 1 MONTH))::DATE AS date FROM spans
), series AS (
  SELECT {'r': region, 'c': product_category, 'p': price_per_unit} AS k, date, CAST(coalesce(units, 0) AS DOUBLE) AS y
  FROM calendar LEFT JOIN product_months USING (region, product_category, price_per_unit, date)
)
-- FORECASTS
, needs AS (
  SELECT k, year_month, CASE WHEN predicted_revenue < 0 THEN 0 ELSE predicted_revenue END AS expected_units,
         CASE WHEN upper_ci < 0 THEN 0 ELSE upper_ci END AS stock_units
  FROM forecasts WHERE model = 'Ensemble'
), highs AS (
  SELECT n.k, min(year_month) AS high FROM needs n JOIN (SELECT k, max(expected_units) AS most FROM needs GROUP BY k) m ON n.k = m.k
  WHERE expected_units >= most - 0.000001 GROUP BY n.k
)
SELECT n.k.r AS region_name, n.k.c AS category, n.k.p AS price_per_unit, year_month, expected_units, stock_units,
       coalesce(year_month = high, false) AS peak
FROM needs n LEFT JOIN highs h ON n.k = h.k
