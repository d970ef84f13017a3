, known AS (
  -- What is known of a customer by the end of each date with sales.
  SELECT DISTINCT ON (customer_id, date) customer_id, date,
         last_value(gender IGNORE NULLS) OVER so_far AS gender, last_value(age_group IGNORE NULLS) OVER so_far AS age_group
  FROM enriched WHERE customer_id IS NOT NULL
  WINDOW so_far AS (PARTITION BY customer_id ORDER BY date, batch_id, line_no ROWS UNBOUNDED PRECEDING)
  ORDER BY customer_id, date, row_number() OVER (PARTITION BY customer_id ORDER BY date, batch_id, line_no) DESC
), starts AS (
  SELECT * FROM known WINDOW w AS (PARTITION BY customer_id ORDER BY date)
  QUALIFY row_number() OVER w = 1 OR gender IS DISTINCT FROM lag(gender) OVER w OR age_group IS DISTINCT FROM lag(age_group) OVER w
), versions AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(date) OVER w AS next_from FROM starts
  WINDOW w AS (PARTITION BY customer_id ORDER BY date)
)
SELECT v.customer_id, version, v.gender, v.age_group, v.date AS valid_from, CAST(next_from - 1 AS DATE) AS valid_to,
       count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS spent
FROM versions v JOIN enriched e ON e.customer_id = v.customer_id AND e.date >= v.date AND (next_from IS NULL OR e.date < next_from)
GROUP BY ALL
