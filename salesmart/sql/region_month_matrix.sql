, h AS (
  SELECT r.region_name, d.month, CAST(sum(f.total_amount) AS DOUBLE) AS revenue
  FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key JOIN dim_region r ON r.region_id = f.region_id
  WHERE d.year = 2023 GROUP BY r.region_name, d.month
)
SELECT region_name,
  sum(revenue) FILTER (WHERE month = 1) AS january, sum(revenue) FILTER (WHERE month = 2) AS february,
  sum(revenue) FILTER (WHERE month = 3) AS march, sum(revenue) FILTER (WHERE month = 4) AS april,
  sum(revenue) FILTER (WHERE month = 5) AS may, sum(revenue) FILTER (WHERE month = 6) AS june,
  sum(revenue) FILTER (WHERE month = 7) AS july, sum(revenue) FILTER (WHERE month = 8) AS august,
  sum(revenue) FILTER (WHERE month = 9) AS september, sum(revenue) FILTER (WHERE month = 10) AS october,
  sum(revenue) FILTER (WHERE month = 11) AS november, sum(revenue) FILTER (WHERE month = 12) AS december
FROM h GROUP BY region_name
