SELECT 'All' AS segment, CAST(count(*) AS BIGINT) AS customers, avg(CAST(age AS DOUBLE)) AS mean_age,
       CAST(min(age) AS INTEGER) AS min_age, CAST(max(age) AS INTEGER) AS max_age
FROM dim_customers
UNION ALL
SELECT gender, CAST(count(*) AS BIGINT), avg(CAST(age AS DOUBLE)), CAST(min(age) AS INTEGER), CAST(max(age) AS INTEGER)
FROM dim_customers GROUP BY gender
