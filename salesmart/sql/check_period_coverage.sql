SELECT 'months_in_year' AS "check", 'agg_monthly_kpis' AS table_name,
       CAST(count(*) FILTER (WHERE starts_with(year_month, '2023-')) AS DOUBLE) AS observed,
       count(*) FILTER (WHERE starts_with(year_month, '2023-')) = 12 AS passed
FROM agg_monthly_kpis
