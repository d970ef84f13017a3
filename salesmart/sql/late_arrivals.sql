SELECT strftime(date, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE loaded_at >= CAST(date + INTERVAL 8 DAY AS TIMESTAMP)) AS BIGINT) AS late_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE loaded_at >= CAST(date + INTERVAL 8 DAY AS TIMESTAMP)), 0) AS DECIMAL(28,2)) AS late_revenue,
       CAST(max(CAST(loaded_at AS DATE) - date) AS INTEGER) AS max_delay_days
FROM clean_rows GROUP BY 1
