-- Every valid customer row, standardized.
SELECT * REPLACE (
    upper(country) AS country,
    lower(email) AS email,
    CASE WHEN regexp_full_match(signup_date, '\d{4}-\d\d?-\d\d?') AND signup_date NOT LIKE '0000%'
        THEN try_strptime(signup_date, '%Y-%m-%d')::DATE END AS signup_date)
FROM raw_customers AS raw
WHERE customer_id IS NOT NULL AND upper(raw.country) IN ('DK', 'FI', 'NO', 'SE')
