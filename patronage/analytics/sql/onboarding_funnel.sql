WITH buyers AS (
    SELECT customer_id, count(*) AS purchases, list(day ORDER BY day NULLS LAST) AS days FROM sales GROUP BY customer_id
)
SELECT coalesce(left(signup_date::VARCHAR, 7), 'unknown') AS signup_month, country, count(*) AS customers,
    count(*) FILTER (purchases IS NULL) AS no_purchase, count(*) FILTER (purchases = 1) AS single_purchase,
    count(*) FILTER (purchases > 1) AS repeat_purchase,
    median(days[1] - signup_date) AS median_days_to_first, median(days[2] - days[1]) AS median_days_to_second
FROM clean_customers LEFT JOIN buyers USING (customer_id)
GROUP BY ALL
