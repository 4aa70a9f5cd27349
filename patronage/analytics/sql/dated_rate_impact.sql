WITH dated AS (
    SELECT customer_id, coalesce(sum(round(dated_amount_in_eur * 100)), 0) AS cents
    FROM convert_at_dated_rates GROUP BY customer_id
)
SELECT customer_id, total_spend AS fixed_spend, cents / 100 AS dated_spend,
    (cents - round(total_spend * 100)) / 100 AS difference, is_high_value AS high_value_fixed,
    cents >= (SELECT list(cents ORDER BY cents)[floor((count(*) - 1) * 8e-1 + 0.5)::BIGINT + 1] FROM dated)
        AS high_value_dated
FROM customer_features JOIN dated USING (customer_id)
