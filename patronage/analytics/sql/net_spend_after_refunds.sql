WITH spend AS (
    SELECT customer_id, total_spend AS gross_spend, count(credited_eur) AS refund_count,
        coalesce(sum(round(credited_eur * 100)), 0) / 100 AS refunded_eur,
        (round(total_spend * 100) - round(refunded_eur * 100)) / 100 AS net_spend
    FROM rfm_features LEFT JOIN (SELECT * FROM refund_ledger WHERE credited_eur > 0) USING (customer_id)
    GROUP BY customer_id, total_spend
)
SELECT spend.*, is_high_value AS high_value_gross,
    net_spend >= (SELECT list(net_spend ORDER BY net_spend)[floor((count(*) - 1) * 8e-1 + 0.5)::BIGINT + 1] FROM spend)
        AS high_value_net
FROM spend JOIN customer_flags USING (customer_id)
