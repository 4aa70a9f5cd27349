SELECT t.* REPLACE (if(t.currency = 'NA', coalesce(home.currency, 'NA'), t.currency) AS currency),
    t.currency = 'NA' AND home.currency IS NOT NULL AS currency_inferred
FROM clean_transactions AS t
LEFT JOIN clean_customers USING (customer_id)
LEFT JOIN home_currencies AS home USING (country)
