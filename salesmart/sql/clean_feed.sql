SELECT transaction_id, date, customer_id, gender, age, product_category, quantity, price_per_unit,
       total_amount, region
FROM clean_rows
