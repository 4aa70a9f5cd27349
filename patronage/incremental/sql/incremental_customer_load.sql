-- substitute: raw_customers = all_raw_customers
SELECT customer_id, country, signup_date, email, feed_no
FROM valid_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no) = 1
