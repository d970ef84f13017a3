, cd AS (
  SELECT f.customer_id, c.gender, CAST(sum(f.total_amount) AS DECIMAL(28,2)) AS total_spent
  FROM fact_sales f JOIN dim_customers c ON c.customer_id = f.customer_id JOIN dim_region r ON r.region_id = f.region_id
  GROUP BY f.customer_id, c.gender, r.region_name
)
SELECT gender, CAST(sum(total_spent) AS DECIMAL(38,2)) AS total_spent,
       CAST(sum(total_spent) AS DOUBLE) / (SELECT CAST(sum(total_spent) AS DOUBLE) FROM cd) * 100 AS spend_share_pct
FROM cd GROUP BY gender
