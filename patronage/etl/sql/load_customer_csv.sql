SELECT line_no, file_name, try_cast(record['customer_id'] AS BIGINT) AS customer_id, record['country'] AS country,
    record['signup_date'] AS signup_date, record['email'] AS email, record['note'] AS note
FROM customer_csv_records
WHERE fits AND NOT is_header
    AND (coalesce(record['customer_id'], '') = ''
        OR regexp_full_match(record['customer_id'], '[+-]?\d+') AND customer_id IS NOT NULL)
