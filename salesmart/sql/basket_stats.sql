SELECT CAST(count(*) AS BIGINT) AS transactions, avg(CAST(quantity AS DOUBLE)) AS avg_units,
       stddev_samp(CAST(quantity AS DOUBLE)) AS std_units, CAST(max(quantity) AS INTEGER) AS max_units
FROM fact_sales
