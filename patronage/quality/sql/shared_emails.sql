SELECT email, count(*) AS customers, min(customer_id) AS first_customer_id,
    list(DISTINCT country ORDER BY country) AS countries
FROM clean_customers
WHERE email <> ''
GROUP BY email
HAVING count(*) > 1
