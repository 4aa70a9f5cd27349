-- Count and revenue of the final transactions per month and country.
SELECT date_trunc('month', day)::DATE AS month, country, count(*) AS transactions,
    coalesce(sum(cents), 0) / 100 AS revenue_eur
FROM sales JOIN clean_customers USING (customer_id)
WHERE day IS NOT NULL
GROUP BY ALL
