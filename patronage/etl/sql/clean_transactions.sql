SELECT transaction_id, customer_id, amount, currency, timestamp, category
FROM valid_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY row_no) = 1
