SELECT currency, coalesce(left(timestamp::VARCHAR, 7), 'unknown') AS month, count(*) AS transactions,
    count(*) - count(rate_to_eur) AS without_rate, count(*) FILTER (age > 4) AS at_stale_rate,
    coalesce(sum(round(dated_amount_in_eur * 100)) FILTER (age > 4), 0) / 100 AS stale_eur,
    max(age) AS oldest_rate_days
FROM (SELECT *, timestamp::DATE - rate_date AS age FROM convert_at_dated_rates)
GROUP BY ALL
