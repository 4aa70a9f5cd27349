SELECT line_no, file_name, try_cast(record['transaction_id'] AS BIGINT) AS transaction_id,
    try_cast(record['customer_id'] AS BIGINT) AS customer_id, try_cast(record['amount'] AS DOUBLE) AS amount,
    record['currency'] AS currency, record['timestamp'] AS timestamp, record['category'] AS category,
    record['note'] AS note
FROM transaction_csv_records
WHERE fits AND NOT is_header
    AND (coalesce(record['transaction_id'], '') = ''
        OR regexp_full_match(record['transaction_id'], '[+-]?\d+') AND transaction_id IS NOT NULL)
    AND (coalesce(record['customer_id'], '') = ''
        OR regexp_full_match(record['customer_id'], '[+-]?\d+') AND customer_id IS NOT NULL)
    AND regexp_full_match(coalesce(record['amount'], ''), '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?')
