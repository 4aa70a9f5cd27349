WITH decided AS (
    SELECT customer_id, email, total_spend, coalesce(transaction_count, 0) AS transactions,
        greatest(signup_date, last_transaction_date::DATE) AS last_activity,
        coalesce((SELECT reference_date FROM feature_settings) - last_activity >= 365, false) AS erased
    FROM clean_customers LEFT JOIN rfm_features USING (customer_id)
)
SELECT customer_id, last_activity, erased, if(erased, transactions, 0) AS unlinked_transactions,
    if(erased, 0, transactions) AS linked_transactions, if(erased, NULL, email) AS email,
    if(erased, NULL, total_spend) >= (
        SELECT list(total_spend ORDER BY total_spend)[floor((count(*) - 1) * 8e-1 + 0.5)::BIGINT + 1]
        FROM decided WHERE NOT erased AND total_spend IS NOT NULL
    ) AS is_high_value
FROM decided
