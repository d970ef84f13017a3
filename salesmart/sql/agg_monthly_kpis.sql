SELECT * FROM agg_monthly_kpis
