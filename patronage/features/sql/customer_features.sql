SELECT customer_id, email, country, signup_date, rfm.* EXCLUDE (customer_id), flags.* EXCLUDE (customer_id)
FROM rfm_features AS rfm
JOIN customer_flags AS flags USING (customer_id)
LEFT JOIN clean_customers USING (customer_id)
