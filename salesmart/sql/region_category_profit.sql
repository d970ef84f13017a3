-- Straight from the clean lines of known regions; profit is the margin on each line.
SELECT region AS region_name, product_category AS category, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue,
       count(transaction_id) AS orders, CAST(sum(total_amount * 0.30) AS DECIMAL(31,4)) AS profit,
       sum(total_amount)::DOUBLE / count(transaction_id) AS avg_order_value
FROM enriched WHERE region IN (SELECT region_name FROM dim_region) GROUP BY ALL
