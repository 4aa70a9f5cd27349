SELECT latest.*, earlier.transactions AS previous_transactions, earlier.revenue_eur AS previous_revenue_eur,
    coalesce(latest.transactions <> earlier.transactions, false) AS restated
FROM monthly_revenue_with_feeds AS latest LEFT JOIN monthly_revenue AS earlier USING (month, country)
