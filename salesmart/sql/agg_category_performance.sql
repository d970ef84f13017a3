SELECT * FROM agg_category_performance
