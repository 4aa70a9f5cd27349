-- substitute: raw_transactions = numbered_transaction_feed
SELECT *
FROM transactions_in_eur JOIN (SELECT transaction_id, feed_no, received_at FROM cleaned_feed) USING (transaction_id)
