SELECT product_category, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue, CAST(sum(profit) AS DECIMAL(31,4)) AS profit,
       CAST(sum(profit) AS DOUBLE) / CAST(sum(total_amount) AS DOUBLE) * 100 AS margin_pct
FROM sales_transactions GROUP BY product_category
