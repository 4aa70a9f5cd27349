SELECT count(*) AS total_customers,
    count(*) FILTER (is_high_value) AS high_value_customers,
    count(*) FILTER (is_churning) AS churning_customers,
    count(*) FILTER (is_churning_2) AS churning_customers_based_on_z_score,
    count(*) FILTER (has_single_transaction) AS single_transaction_customers,
    min(total_spend) AS total_spend_min,
    max(total_spend) AS total_spend_max,
    round_even(sum(round(total_spend * 100)) / 100 / count(*) * 100, 0) / 100 AS total_spend_mean,
    round_even((quantile_disc(total_spend, 0.5) - quantile_disc(-total_spend, 0.5)) / 2 * 100, 0) / 100
        AS total_spend_median,
    min(transaction_count) AS transaction_count_min,
    max(transaction_count) AS transaction_count_max,
    round_even(avg(transaction_count) * 100, 0) / 100 AS transaction_count_mean,
    median(transaction_count) AS transaction_count_median,
    round_even(avg(days_since_last_transaction) * 10, 0) / 10 AS avg_days_since_last_transaction
FROM customer_features
