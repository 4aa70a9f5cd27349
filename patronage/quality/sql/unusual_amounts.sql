SELECT transaction_id, customer_id, amount_in_eur, count(*) OVER past AS past_count,
    avg(cents) OVER past / 100 AS past_mean, stddev_samp(cents) OVER past / 100 AS past_std,
    (cents - avg(cents) OVER past) / stddev_samp(cents) OVER past AS z_score
FROM sales
WHERE timestamp IS NOT NULL AND cents IS NOT NULL
WINDOW past AS (PARTITION BY customer_id ORDER BY timestamp RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
QUALIFY past_count >= 5 AND min(cents) OVER past < max(cents) OVER past AND round(z_score, 9) > 3
