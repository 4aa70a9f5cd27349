SELECT stage, count(transaction_id) AS total_transactions, count(DISTINCT customer_id) AS unique_customers,
    list_sort(list_distinct(list(currency))) AS currencies, list_sort(list_distinct(list(category))) AS categories,
    round_even(min(amount) * 100, 0) / 100 AS amount_min,
    round_even(max(amount) * 100, 0) / 100 AS amount_max,
    round_even(favg(amount) * 100, 0) / 100 AS amount_mean,
    round_even((quantile_disc(amount, 0.5) - quantile_disc(-amount, 0.5)) / 2 * 100, 0) / 100 AS amount_median,
    min(timestamp)::VARCHAR AS min_timestamp, max(timestamp)::VARCHAR AS max_timestamp,
    count(*) FILTER (currency = 'NA') AS na_currency_count, count(*) FILTER (category = 'NA') AS na_category_count
FROM (VALUES ('cleaned'), ('inferred')) AS stages(stage)
LEFT JOIN staged_transactions USING (stage)
GROUP BY stage
