-- Readable customer records whose date parses, in the form of the raw export.
SELECT line_no AS row_no, customer_id, country, signup_date, email
FROM load_customer_csv
WHERE signup_date IS NULL
    OR regexp_full_match(signup_date, '\d{4}-\d\d?-\d\d?') AND signup_date NOT LIKE '0000%'
        AND try_strptime(signup_date, '%Y-%m-%d') IS NOT NULL
