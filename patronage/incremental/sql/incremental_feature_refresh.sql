-- substitute: raw_customers = all_raw_customers
-- substitute: raw_transactions = all_raw_transactions
SELECT * FROM customer_features
