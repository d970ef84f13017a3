, c AS (SELECT (SELECT count(*) FROM pos_feed) AS raw, (SELECT count(*) FROM clean_rows) AS clean,
               (SELECT count(*) FROM fact_sales) AS fact)
SELECT 'raw_equals_clean' AS "check", 'pos_feed' AS table_name, CAST(raw - clean AS DOUBLE) AS observed, raw = clean AS passed FROM c
UNION ALL SELECT 'fact_equals_clean', 'fact_sales', CAST(clean - fact AS DOUBLE), clean = fact FROM c
UNION ALL SELECT 'not_empty', 'dim_date', CAST(count(*) AS DOUBLE), count(*) > 0 FROM dim_date
UNION ALL SELECT 'not_empty', 'dim_customers', CAST(count(*) AS DOUBLE), count(*) > 0 FROM dim_customers
UNION ALL SELECT 'not_empty', 'dim_products', CAST(count(*) AS DOUBLE), count(*) > 0 FROM dim_products
UNION ALL SELECT 'not_empty', 'dim_region', CAST(count(*) AS DOUBLE), count(*) > 0 FROM dim_region
