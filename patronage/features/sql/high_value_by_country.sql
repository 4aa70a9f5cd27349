WITH thresholds AS (
    SELECT country,
        list(total_spend ORDER BY total_spend)[floor((count(*) - 1) * 8e-1 + 0.5)::BIGINT + 1] AS country_threshold
    FROM customer_features
    GROUP BY country
)
SELECT customer_id, country, total_spend, country_threshold,
    total_spend >= country_threshold AS high_value_in_country, is_high_value
FROM customer_features JOIN thresholds USING (country)
