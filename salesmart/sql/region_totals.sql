SELECT region_name, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(profit) AS DECIMAL(38,4)) AS profit
FROM agg_region_performance GROUP BY region_name
