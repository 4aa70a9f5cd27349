SELECT transaction_id, customer_id, timestamp, lag(transaction_id) OVER history AS previous_transaction_id,
    (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER history)) // 86400000000 AS interevent_days
FROM transactions_in_eur
WHERE timestamp IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY timestamp, transaction_id)
QUALIFY previous_transaction_id IS NOT NULL
