SELECT *,
    CASE WHEN transaction_id IS NULL THEN 'null_transaction_id'
        WHEN customer_id IS NULL THEN 'null_customer_id'
        WHEN amount IS NULL OR amount <= 0 THEN 'invalid_amount'
        WHEN row_no NOT IN (SELECT min(row_no) FROM valid_transactions GROUP BY transaction_id) THEN 'duplicate_id'
        WHEN customer_id NOT IN (SELECT customer_id FROM clean_customers) THEN 'orphan' END AS reason
FROM raw_transactions
WHERE reason IS NOT NULL
