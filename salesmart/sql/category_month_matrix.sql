, h AS (
  SELECT p.category, d.month, sum(f.total_amount) AS revenue
  FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key JOIN dim_products p ON p.product_id = f.product_id
  GROUP BY p.category, d.month
)
SELECT category,
  CAST(sum(revenue) FILTER (WHERE month = 1) AS DECIMAL(38,2)) AS january, CAST(sum(revenue) FILTER (WHERE month = 2) AS DECIMAL(38,2)) AS february,
  CAST(sum(revenue) FILTER (WHERE month = 3) AS DECIMAL(38,2)) AS march, CAST(sum(revenue) FILTER (WHERE month = 4) AS DECIMAL(38,2)) AS april,
  CAST(sum(revenue) FILTER (WHERE month = 5) AS DECIMAL(38,2)) AS may, CAST(sum(revenue) FILTER (WHERE month = 6) AS DECIMAL(38,2)) AS june,
  CAST(sum(revenue) FILTER (WHERE month = 7) AS DECIMAL(38,2)) AS july, CAST(sum(revenue) FILTER (WHERE month = 8) AS DECIMAL(38,2)) AS august,
  CAST(sum(revenue) FILTER (WHERE month = 9) AS DECIMAL(38,2)) AS september, CAST(sum(revenue) FILTER (WHERE month = 10) AS DECIMAL(38,2)) AS october,
  CAST(sum(revenue) FILTER (WHERE month = 11) AS DECIMAL(38,2)) AS november, CAST(sum(revenue) FILTER (WHERE month = 12) AS DECIMAL(38,2)) AS december
FROM h GROUP BY category
