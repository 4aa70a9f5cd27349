SELECT customer_id, if(customer_id IN (SELECT customer_id FROM raw_customers), 'rejected', 'unknown') AS reason,
    count(*) AS transactions, coalesce(sum(round_even(amount * rate * 100, 0)), 0) / 100 AS lost_eur,
    min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM clean_transactions LEFT JOIN home_currencies USING (currency)
WHERE customer_id NOT IN (SELECT customer_id FROM clean_customers)
GROUP BY customer_id
