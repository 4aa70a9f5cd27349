WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', day)::DATE AS month,
        date_trunc('month', min(day) OVER (PARTITION BY customer_id))::DATE AS first_month
    FROM sales WHERE day IS NOT NULL
), month_before AS (
    SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_active FROM active
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM active
)
SELECT month, count(first_month) AS active_customers, count(*) FILTER (first_month = month) AS new_customers,
    count(first_month) FILTER (was_active) AS retained_customers,
    active_customers - new_customers - retained_customers AS reactivated_customers,
    count(*) FILTER (was_active AND first_month IS NULL) AS lapsed_customers
FROM months LEFT JOIN (SELECT * FROM active FULL JOIN month_before USING (customer_id, month)) USING (month)
GROUP BY month
