, tx AS (
  SELECT *, CAST(year AS VARCHAR) AS f_year, CAST(quarter AS VARCHAR) AS f_quarter, CAST(month AS VARCHAR) AS f_month,
         strftime(date, '%Y-%m') AS f_year_month
  FROM sales_transactions
), v AS (SELECT DISTINCT view_id, field, value FROM saved_views),
views AS (SELECT DISTINCT view_id FROM saved_views),
member AS (
  SELECT w.view_id, t.transaction_id, t.customer_id, t.total_amount, t.profit
  FROM views w, tx t
  WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT DISTINCT field FROM v WHERE v.view_id = w.view_id) f
    WHERE NOT EXISTS (
      SELECT 1 FROM v WHERE v.view_id = w.view_id AND v.field = f.field AND v.value = CASE f.field
        WHEN 'year' THEN t.f_year WHEN 'quarter' THEN t.f_quarter WHEN 'month' THEN t.f_month
        WHEN 'month_name' THEN t.month_name WHEN 'year_month' THEN t.f_year_month WHEN 'region' THEN t.region
        WHEN 'category' THEN t.product_category WHEN 'gender' THEN t.gender WHEN 'age_group' THEN t.age_group END))
)
SELECT w.view_id, CAST(count(m.transaction_id) AS BIGINT) AS orders,
       CAST(coalesce(sum(m.total_amount), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(m.profit), 0) AS DECIMAL(31,4)) AS profit,
       CAST(count(DISTINCT m.customer_id) AS BIGINT) AS unique_customers
FROM views w LEFT JOIN member m ON m.view_id = w.view_id
GROUP BY w.view_id
