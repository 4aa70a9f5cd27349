WITH newcomers AS (
    SELECT customer_id, country, received_at AS registered_at FROM customer_entries
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no) = 1 AND feed_no IS NOT NULL
)
SELECT n.customer_id, n.country, registered_at, count(transaction_id) AS purchases, min(timestamp) AS first_purchase_at,
    coalesce(sum(round_even(amount * paid.rate * 100, 0)), 0) / 100 AS spend_eur
FROM newcomers AS n
JOIN home_currencies AS home USING (country)
LEFT JOIN cleaned_feed AS t ON n.customer_id = t.customer_id
    AND timestamp BETWEEN registered_at - INTERVAL 336 HOUR AND registered_at + INTERVAL 336 HOUR
LEFT JOIN home_currencies AS paid ON paid.currency = if(t.currency = 'NA', home.currency, t.currency)
GROUP BY ALL
