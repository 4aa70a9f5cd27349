SELECT transaction_id, customer_id, timestamp,
    count(*) OVER recent AS transactions_30d, coalesce(sum(cents) OVER recent, 0) / 100 AS spend_30d,
    count(*) OVER history AS transactions_to_date, coalesce(sum(cents) OVER history, 0) / 100 AS spend_to_date
FROM sales
WHERE timestamp IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY timestamp),
    recent AS (PARTITION BY customer_id ORDER BY timestamp RANGE INTERVAL '719:59:59' PRECEDING)
