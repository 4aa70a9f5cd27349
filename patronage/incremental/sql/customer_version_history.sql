WITH starts AS (
    SELECT * FROM customer_entries
    QUALIFY (country, signup_date, email) IS DISTINCT FROM
        lag((country, signup_date, email)) OVER (PARTITION BY customer_id ORDER BY row_no)
)
SELECT customer_id, row_number() OVER versions AS version, country, signup_date, email, received_at AS valid_from,
    lead(received_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY customer_id ORDER BY row_no)
