-- The transaction feed numbered as an export.
SELECT *, row_number() OVER (ORDER BY received_at, feed_no) AS row_no FROM transaction_feed
