-- substitute: raw_transactions = numbered_transaction_feed
SELECT received_at::DATE AS received_date, count(*) AS deliveries, count(DISTINCT feed_no) AS messages,
    count(DISTINCT feed_no) FILTER (transaction_id IS NULL OR customer_id IS NULL) AS null_ids,
    count(DISTINCT feed_no) FILTER (amount IS NULL OR amount <= 0) AS invalid_amounts,
    count(DISTINCT feed_no) FILTER (currency = 'NA') AS na_currencies,
    count(DISTINCT feed_no) FILTER (category = 'NA') AS na_categories,
    count(DISTINCT feed_no) FILTER (time_text IS NULL) AS null_timestamps,
    count(DISTINCT feed_no) FILTER (time_text IS NOT NULL AND timestamp IS NULL) AS bad_timestamps,
    count(DISTINCT feed_no) FILTER (received_at > timestamp + INTERVAL 24 HOUR) AS late_messages,
    count(DISTINCT feed_no) FILTER (timestamp > received_at) AS future_messages
FROM standardized_transactions
GROUP BY received_date
