, cd AS (
  SELECT f.customer_id, c.age_group, CAST(sum(f.total_amount) AS DECIMAL(28,2)) AS total_spent
  FROM fact_sales f JOIN dim_customers c ON c.customer_id = f.customer_id JOIN dim_region r ON r.region_id = f.region_id
  GROUP BY f.customer_id, c.age_group, r.region_name
)
SELECT age_group, CAST(sum(total_spent) AS DECIMAL(38,2)) AS total_spent, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM cd GROUP BY age_group
