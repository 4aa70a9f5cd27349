SELECT * FROM clean_transactions WHERE customer_id IN (SELECT customer_id FROM clean_customers)
