SELECT customer_id, country, signup_date, email, feed_no, received_at AS updated_at
FROM customer_entries
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_no DESC) = 1
