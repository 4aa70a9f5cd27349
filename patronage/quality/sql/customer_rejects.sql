SELECT raw.*,
    CASE WHEN customer_id IS NULL THEN 'null_customer_id'
        WHEN row_no NOT IN (SELECT row_no FROM valid_customers) THEN 'invalid_country'
        ELSE 'duplicate_id' END AS reason,
    kept_row_no
FROM raw_customers AS raw
LEFT JOIN (SELECT customer_id, min(row_no) AS kept_row_no FROM valid_customers GROUP BY ALL) USING (customer_id)
WHERE row_no IS DISTINCT FROM kept_row_no
