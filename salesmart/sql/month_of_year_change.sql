, m AS (
  SELECT d.month, d.month_name, CAST(sum(f.total_amount) AS DECIMAL(28,2)) AS revenue
  FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key GROUP BY d.month, d.month_name
)
SELECT month, month_name, revenue,
       round(CAST(revenue - lag(revenue) OVER (ORDER BY month) AS DOUBLE)
             / nullif(CAST(lag(revenue) OVER (ORDER BY month) AS DOUBLE), 0) * 100 * 100) / 100 + 0.0 AS change_pct,
       revenue = max(revenue) OVER () AS is_peak, revenue = min(revenue) OVER () AS is_trough
FROM m
