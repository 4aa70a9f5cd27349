SELECT country, count(*) FILTER (NOT currency_inferred) AS stated_rows,
    count(*) FILTER (NOT currency_inferred AND t.currency = home.currency) AS home_currency_rows,
    home_currency_rows / nullif(stated_rows, 0) AS home_share,
    count(*) FILTER (currency_inferred) AS inferred_rows,
    coalesce(sum(cents) FILTER (currency_inferred), 0) / 100 AS inferred_eur
FROM sales AS t
JOIN (SELECT transaction_id, currency_inferred FROM infer_currency) USING (transaction_id)
JOIN clean_customers USING (customer_id)
JOIN home_currencies AS home USING (country)
GROUP BY country
