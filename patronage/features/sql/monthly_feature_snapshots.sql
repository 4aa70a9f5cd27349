WITH seen AS (
    SELECT snapshot_date, customer_id, coalesce(sum(cents), 0) / 100 AS total_spend, count(*) AS transaction_count,
        snapshot_date - max(day) AS days_since_last_transaction,
        avg(interevent_days) AS mean_interevent_days, stddev_samp(interevent_days) AS std_interevent_days
    FROM sales
    LEFT JOIN (SELECT transaction_id, interevent_days FROM interevent_gaps) USING (transaction_id)
    JOIN (SELECT DISTINCT last_day(day) AS snapshot_date FROM sales) ON day <= snapshot_date
    GROUP BY snapshot_date, customer_id
), thresholds AS (
    SELECT snapshot_date,
        list(total_spend ORDER BY total_spend)[floor((count(*) - 1) * 8e-1 + 0.5)::BIGINT + 1] AS threshold
    FROM seen GROUP BY snapshot_date
)
SELECT seen.*, total_spend >= threshold AS is_high_value, days_since_last_transaction >= 50 AS is_churning,
    days_since_last_transaction > round(mean_interevent_days + 2 * std_interevent_days, 9) AS is_churning_2,
    transaction_count = 1 AS has_single_transaction
FROM seen JOIN thresholds USING (snapshot_date)
