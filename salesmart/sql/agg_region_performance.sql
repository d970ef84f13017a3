SELECT * FROM agg_region_performance
