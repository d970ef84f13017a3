, totals AS (
  SELECT customer_id, max(date_key) AS last_purchase_date, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS spent
  FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
), scored AS (
  SELECT *, CAST(date_diff('day', last_purchase_date, max(last_purchase_date) OVER ()) AS INTEGER) AS recency_days,
         CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase_date) - 1) // count(*) OVER () AS INTEGER) AS r,
         CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS f,
         CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS m
  FROM totals
)
SELECT customer_id, last_purchase_date, recency_days, orders, spent, r AS recency_score, f AS frequency_score,
       m AS monetary_score, concat(r, f, m) AS segment
FROM scored
