SELECT count(*) AS total_customers, coalesce(list(DISTINCT country ORDER BY country), []) AS countries,
    min(signup_date)::VARCHAR AS min_signup_date, max(signup_date)::VARCHAR AS max_signup_date,
    count(*) - count(email) AS null_emails, count(*) - count(DISTINCT [email]) AS duplicate_emails
FROM clean_customers
