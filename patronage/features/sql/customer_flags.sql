SELECT customer_id,
    total_spend >= (
        SELECT list(total_spend ORDER BY total_spend)[
            floor((count(*) - 1) * (SELECT high_value_percentile FROM feature_settings) + 0.5)::BIGINT + 1]
        FROM rfm_features
    ) AS is_high_value,
    days_since_last_transaction >= (SELECT churn_days FROM feature_settings) AS is_churning,
    days_since_last_transaction > round(mean_interevent_days + 2 * std_interevent_days, 9) AS is_churning_2,
    transaction_count = 1 AS has_single_transaction
FROM rfm_features
