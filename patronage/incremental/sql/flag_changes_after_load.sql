WITH flags AS (
    SELECT customer_id, unnest(['is_high_value', 'is_churning', 'is_churning_2', 'has_single_transaction']) AS flag,
        unnest([a.is_high_value, a.is_churning, a.is_churning_2, a.has_single_transaction]) AS old_value,
        unnest([b.is_high_value, b.is_churning, b.is_churning_2, b.has_single_transaction]) AS new_value,
        a.transaction_count IS NULL AS new_customer
    FROM incremental_feature_refresh AS b LEFT JOIN customer_features AS a USING (customer_id)
)
SELECT * FROM flags WHERE old_value IS DISTINCT FROM new_value
