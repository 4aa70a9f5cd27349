WITH dated AS (
    SELECT *, max(day) OVER () - 50 AS cutoff, max(day) OVER (PARTITION BY customer_id) AS last_day
    FROM sales LEFT JOIN (SELECT transaction_id, interevent_days FROM interevent_gaps) USING (transaction_id)
), customers AS (
    SELECT customer_id, min(cutoff - day) AS idle, bool_and(last_day <= cutoff) AS churned,
        round(avg(interevent_days) + 2 * stddev_samp(interevent_days), 9) AS usual_pause
    FROM dated WHERE day <= cutoff GROUP BY customer_id
), verdicts AS (
    SELECT unnest(['is_churning', 'is_churning_2']) AS rule, unnest([idle >= 50, idle > usual_pause]) AS flag, churned
    FROM customers
)
SELECT rule, count(*) FILTER (flag AND churned) AS true_positives,
    count(*) FILTER (flag AND NOT churned) AS false_positives,
    count(*) FILTER (NOT flag AND churned) AS false_negatives,
    count(*) FILTER (NOT flag AND NOT churned) AS true_negatives,
    count(churned) FILTER (flag IS NULL) AS undecided,
    true_positives / nullif(true_positives + false_positives, 0) AS precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall
FROM (VALUES ('is_churning'), ('is_churning_2')) AS rules(rule)
LEFT JOIN verdicts USING (rule)
GROUP BY rule
