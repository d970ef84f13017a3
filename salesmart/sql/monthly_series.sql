SELECT CAST(strptime(year_month || '-01', '%Y-%m-%d') AS DATE) AS date, year_month,
       CAST(total_revenue AS DOUBLE) AS total_revenue, total_orders
FROM agg_monthly_kpis WHERE year_month < '2024-07'
