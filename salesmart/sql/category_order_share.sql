SELECT category, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(orders) AS DOUBLE) / (SELECT sum(orders) FROM agg_category_performance) * 100 AS order_share_pct
FROM agg_category_performance GROUP BY category
