, per AS (SELECT strftime(date_key, '%Y-%m') AS year_month, customer_id, count(*) AS n
          FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT year_month, count(*) AS total_customers, count(*) FILTER (WHERE n > 1) AS repeat_buyers FROM per GROUP BY 1)
SELECT year_month, CAST(total_customers AS BIGINT) AS total_customers, CAST(repeat_buyers AS BIGINT) AS repeat_buyers,
       round_even(CAST(repeat_buyers AS DOUBLE) / nullif(total_customers, 0) * 100 * 100, 0) / 100 + 0.0 AS repeat_rate_pct,
       CAST(total_customers - repeat_buyers AS BIGINT) AS one_time_buyers
FROM s
