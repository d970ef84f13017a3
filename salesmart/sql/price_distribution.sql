SELECT product_category, price_per_unit, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(quantity) AS BIGINT) AS units
FROM sales_transactions GROUP BY product_category, price_per_unit
