, s AS (SELECT CAST(strptime(year_month || '-01', '%Y-%m-%d') AS DATE) AS date, CAST(total_revenue AS DOUBLE) AS y
        FROM agg_monthly_kpis WHERE year_month < '2024-07'),
x AS (SELECT *, CAST(row_number() OVER (ORDER BY date) - 1 AS DOUBLE) AS x FROM s),
o AS (SELECT CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope, avg(y) AS mu, stddev_pop(y) AS sd, count(*) AS n FROM x),
bm AS (SELECT month(date) AS m, avg(y) AS a FROM s GROUP BY 1),
pk AS (SELECT arg_max(struct_pack(m := m, a := a), struct_pack(a := a, mm := -m)) AS p,
              arg_min(struct_pack(m := m, a := a), struct_pack(a := a, mm := m)) AS t FROM bm)
SELECT round_even(slope * 100, 0) / 100 + 0.0 AS trend_slope_per_month,
       CASE WHEN slope > 0 THEN 'Upward' ELSE 'Downward' END AS trend_direction,
       round_even(mu * 100, 0) / 100 + 0.0 AS mean_revenue, round_even(sd * 100, 0) / 100 + 0.0 AS std_revenue,
       round_even(sd / nullif(mu, 0) * 100 * 100, 0) / 100 + 0.0 AS coefficient_of_variation_pct,
       CAST(p.m AS INTEGER) AS peak_month, CAST(t.m AS INTEGER) AS trough_month,
       round_even(p.a * 100, 0) / 100 + 0.0 AS peak_revenue, round_even(t.a * 100, 0) / 100 + 0.0 AS trough_revenue
FROM o, pk WHERE o.n > 0
