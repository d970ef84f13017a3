, cd AS (
  SELECT f.customer_id, c.age_group, count(*) AS total_orders
  FROM fact_sales f JOIN dim_customers c ON c.customer_id = f.customer_id JOIN dim_region r ON r.region_id = f.region_id
  GROUP BY f.customer_id, c.age_group, r.region_name
)
SELECT age_group, CAST(sum(total_orders) AS BIGINT) AS orders,
       CAST(sum(total_orders) AS DOUBLE) / (SELECT sum(total_orders) FROM cd) * 100 AS order_share_pct
FROM cd GROUP BY age_group
