SELECT country, row_number() OVER (PARTITION BY country ORDER BY total_spend DESC, customer_id) AS position,
    customer_id, email, total_spend, days_since_last_transaction, preferred_category
FROM customer_features
WHERE is_high_value AND (is_churning OR is_churning_2) AND email <> ''
QUALIFY position <= 100
