WITH lines AS (
    SELECT 'customers' AS source, file_name, line_no, is_header, fits,
        line_no IN (SELECT line_no FROM load_customer_csv) AS readable,
        line_no IN (SELECT row_no FROM sound_customer_records) AS sound
    FROM customer_csv_records
    UNION ALL
    SELECT 'transactions', file_name, line_no, is_header, fits,
        line_no IN (SELECT line_no FROM load_transaction_csv),
        line_no IN (SELECT row_no FROM sound_transaction_records)
    FROM transaction_csv_records
)
SELECT source, file_name, bool_or(is_header AND fits) AS header_ok,
    count(*) FILTER (NOT is_header) AS records,
    count(*) FILTER (NOT is_header AND NOT readable) AS unreadable_records,
    count(*) FILTER (readable AND NOT sound) AS unparseable_dates,
    min(line_no) FILTER (NOT is_header AND NOT sound) AS first_bad_line_no,
    header_ok AND unreadable_records + unparseable_dates = 0 AS accepted
FROM lines
GROUP BY source, file_name
