-- Every valid transaction row, standardized.
SELECT * FROM standardized_transactions
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount > 0
