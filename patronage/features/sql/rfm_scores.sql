WITH measures AS (
    SELECT customer_id, unnest(['r', 'f', 'm']) AS measure,
        unnest([days_since_last_transaction, transaction_count, total_spend]) AS value
    FROM rfm_features
), ordered AS (
    SELECT measure, unnest([2e-1, 4e-1, 6e-1, 8e-1]) AS share, list(value ORDER BY value) AS ascending
    FROM measures WHERE value IS NOT NULL GROUP BY measure
), cuts AS (
    SELECT measure, ascending[floor((len(ascending) - 1) * share + 0.5)::BIGINT + 1] AS cut FROM ordered
), scores AS (
    SELECT customer_id, measure, (1 + sum(if(measure = 'r', value <= cut, value >= cut)::INT))::INT AS score
    FROM measures JOIN cuts USING (measure) GROUP BY ALL
)
SELECT customer_id, max(score) FILTER (measure = 'r') AS recency_score,
    max(score) FILTER (measure = 'f') AS frequency_score, max(score) FILTER (measure = 'm') AS monetary_score,
    recency_score::VARCHAR || frequency_score || monetary_score AS rfm_code
FROM scores
GROUP BY customer_id
