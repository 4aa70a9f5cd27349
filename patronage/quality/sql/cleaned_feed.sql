-- The transaction feed cleaned on its own.
-- substitute: raw_transactions = numbered_transaction_feed
SELECT * FROM valid_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY row_no) = 1
