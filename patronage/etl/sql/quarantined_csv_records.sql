WITH lines AS (
    SELECT 'customers' AS source, *, line_no IN (SELECT line_no FROM load_customer_csv) AS readable,
        line_no IN (SELECT row_no FROM sound_customer_records) AS sound, ['customer_id'] AS ids
    FROM customer_csv_records
    UNION ALL
    SELECT 'transactions', *, line_no IN (SELECT line_no FROM load_transaction_csv),
        line_no IN (SELECT row_no FROM sound_transaction_records), ['transaction_id', 'customer_id']
    FROM transaction_csv_records
)
SELECT source, line_no, file_name, line_text,
    CASE WHEN readable THEN 'unparseable_date'
        WHEN NOT bool_or(is_header AND fits) OVER (PARTITION BY source, file_name) THEN 'bad_header'
        WHEN NOT well_quoted THEN 'bad_quoting'
        WHEN NOT fits THEN 'wrong_field_count'
        ELSE 'malformed_' || coalesce([
            id FOR id IN ids IF record[id] <> ''
                AND (NOT regexp_full_match(record[id], '[+-]?\d+') OR try_cast(record[id] AS BIGINT) IS NULL)
        ][1], 'amount') END AS reason
FROM lines
QUALIFY NOT is_header AND NOT sound
