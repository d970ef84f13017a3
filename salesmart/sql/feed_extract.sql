SELECT transaction_id,
       CASE WHEN regexp_full_match(t_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(t_date, '%Y-%m-%d') AS DATE) END AS date,
       customer_id, gender,
       CASE WHEN regexp_full_match(t_age, '-?[0-9]+') THEN try_cast(t_age AS INTEGER) END AS age,
       product_category,
       CASE WHEN regexp_full_match(t_quantity, '-?[0-9]+') THEN try_cast(t_quantity AS INTEGER) END AS quantity,
       CASE WHEN regexp_full_match(t_price, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(t_price AS DECIMAL(12,2)) END AS price_per_unit,
       CASE WHEN regexp_full_match(t_total, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(t_total AS DECIMAL(18,2)) END AS total_amount,
       region, batch_id, line_no, loaded_at
FROM trimmed
