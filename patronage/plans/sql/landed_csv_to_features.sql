-- substitute: raw_customers = sound_customer_records
-- substitute: raw_transactions = sound_transaction_records
SELECT * FROM customer_features
