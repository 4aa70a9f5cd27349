SELECT transaction_id, lag(transaction_id) OVER charges AS previous_transaction_id, customer_id, amount, currency,
    timestamp, date_diff('second', lag(timestamp) OVER charges, timestamp) AS seconds_apart
FROM transactions_in_eur
WHERE timestamp IS NOT NULL
WINDOW charges AS (PARTITION BY customer_id, amount, currency ORDER BY timestamp, transaction_id)
QUALIFY seconds_apart <= 60
