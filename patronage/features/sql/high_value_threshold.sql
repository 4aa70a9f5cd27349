WITH spends AS (
    SELECT unnest([50, 80, 90, 99]) AS percentile, list(total_spend ORDER BY total_spend) AS ascending
    FROM rfm_features
), thresholds AS (
    SELECT *, ascending[floor((len(ascending) - 1) * (percentile / 100) + 0.5)::BIGINT + 1] AS threshold FROM spends
)
SELECT percentile, threshold, len(ascending) AS customers,
    len([spend FOR spend IN ascending IF spend >= threshold]) AS customers_at_or_above
FROM thresholds
WHERE threshold IS NOT NULL
