WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS cohort_size
    FROM clean_customers WHERE signup_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_since_signup, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    coalesce(sum(cents), 0) / 100 AS revenue_eur
FROM sales JOIN members USING (customer_id)
WHERE day IS NOT NULL
GROUP BY cohort_month, months_since_signup, cohort_size
