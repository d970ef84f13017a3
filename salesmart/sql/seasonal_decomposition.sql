, series AS (
  SELECT *, row_number() OVER (PARTITION BY region_name ORDER BY year_month) AS i, count(*) OVER (PARTITION BY region_name) AS n
  FROM (SELECT NULL AS region_name, year_month, CAST(total_revenue AS DOUBLE) AS y FROM agg_monthly_kpis
        UNION ALL SELECT region_name, year_month, CAST(revenue AS DOUBLE) FROM agg_region_performance)
  WHERE year_month < '2024-07'
), trends AS (
  SELECT s.region_name, s.year_month, s.y,
         CASE WHEN count(*) = 13 THEN sum(CASE WHEN abs(t.i - s.i) = 6 THEN t.y / 2 ELSE t.y END) / 12 END AS trend
  FROM series s JOIN series t ON t.region_name IS NOT DISTINCT FROM s.region_name AND abs(t.i - s.i) <= 6
  WHERE s.n >= 24 GROUP BY ALL
), means AS (
  SELECT region_name, year_month[6:7] AS m, avg(y - trend) AS mean FROM trends WHERE trend IS NOT NULL GROUP BY ALL
), parts AS (SELECT region_name, m, mean - avg(mean) OVER (PARTITION BY region_name) AS seasonal FROM means)
SELECT t.region_name, year_month, y AS revenue, trend, seasonal, y - trend - seasonal AS remainder
FROM trends t LEFT JOIN parts p ON p.region_name IS NOT DISTINCT FROM t.region_name AND p.m = t.year_month[6:7]
