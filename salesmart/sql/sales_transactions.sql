SELECT * FROM sales_transactions
