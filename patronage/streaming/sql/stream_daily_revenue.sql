SELECT timestamp::DATE AS purchase_date, country, count(*) AS transactions,
    coalesce(sum(round(amount_in_eur * 100)), 0) / 100 AS revenue_eur,
    count(*) FILTER (received_at > timestamp + INTERVAL 24 HOUR) AS late_transactions
FROM stream_etl_transactions JOIN clean_customers USING (customer_id)
WHERE timestamp IS NOT NULL
GROUP BY ALL
