, ends AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(loaded_at)), date_trunc('month', max(loaded_at)), INTERVAL 1 MONTH)) AS DATE) AS k
  FROM pos_feed
), decided AS (
  SELECT k, p.* FROM ends JOIN parsed p ON p.loaded_at < k + INTERVAL 1 MONTH WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY k, transaction_id ORDER BY batch_id, line_no) = 1
), reports AS (
  SELECT k, strftime(date, '%Y-%m') AS year_month, CAST(sum(quantity * price_per_unit) AS DECIMAL(28,2)) AS revenue, count(*) AS orders
  FROM decided WHERE quantity > 0 AND price_per_unit > 0 AND total_amount > 0 GROUP BY ALL
)
SELECT strftime(r.k, '%Y-%m') AS known_at, r.year_month, r.revenue AS total_revenue, r.orders AS total_orders,
       CAST(r.revenue - b.revenue AS DECIMAL(28,2)) AS revenue_change, r.orders - b.orders AS orders_change
FROM reports r LEFT JOIN reports b ON b.year_month = r.year_month AND b.k = r.k - INTERVAL 1 MONTH
