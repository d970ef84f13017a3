, bought AS (
  SELECT customer_id, date_trunc('month', date_key) AS m, total_amount,
         date_trunc('month', min(date_key) OVER (PARTITION BY customer_id)) AS c
  FROM fact_sales WHERE customer_id IS NOT NULL
), cohorts AS (SELECT c, count(DISTINCT customer_id) AS size FROM bought GROUP BY c),
grid AS (
  SELECT c, size, unnest(range(0, date_diff('month', c, (SELECT max(m) FROM bought)) + 1)) AS since FROM cohorts
)
SELECT strftime(g.c, '%Y-%m') AS cohort_month, CAST(since AS INTEGER) AS months_since, size AS cohort_size,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / size * 100 AS retention_pct,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS revenue
FROM grid g LEFT JOIN bought b ON b.c = g.c AND date_diff('month', b.c, b.m) = g.since
GROUP BY g.c, since, size
