WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, category) AS in_category,
        count(*) OVER (PARTITION BY customer_id, currency) AS in_currency
    FROM sales LEFT JOIN (SELECT transaction_id, interevent_days FROM interevent_gaps) USING (transaction_id)
)
SELECT customer_id,
    coalesce(sum(cents), 0) / 100 AS total_spend,
    round_even(sum(cents) / count(cents), 0) / 100 AS avg_transaction_amount,
    round_even(stddev_samp(cents), 0) / 100 AS std_transaction_amount,
    min(amount_in_eur) AS min_transaction_amount,
    max(amount_in_eur) AS max_transaction_amount,
    count(*) AS transaction_count,
    min(timestamp) AS first_transaction_date,
    max(timestamp) AS last_transaction_date,
    (SELECT reference_date FROM feature_settings) - max(day) AS days_since_last_transaction,
    max(day) - min(day) AS customer_tenure_days,
    avg(interevent_days) AS mean_interevent_days,
    stddev_samp(interevent_days) AS std_interevent_days,
    first(category ORDER BY in_category DESC, category) AS preferred_category,
    first(currency ORDER BY in_currency DESC, currency) AS preferred_currency
FROM counted
GROUP BY customer_id
