SELECT transaction_id, date, customer_id, gender, age, product_category, quantity, price_per_unit,
       total_amount, region, year, quarter, month, month_name, week, day_of_week, day_name, is_weekend,
       date_key, year_month, age_group, profit, profit_margin_pct
FROM enriched
