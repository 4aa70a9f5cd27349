-- substitute: raw_customers = all_raw_customers
-- substitute: raw_transactions = all_raw_transactions
SELECT *
FROM transactions_in_eur
JOIN (SELECT transaction_id, first(feed_no ORDER BY row_no) AS feed_no FROM valid_transactions GROUP BY ALL)
    USING (transaction_id)
