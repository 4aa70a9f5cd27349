-- substitute: csv_lines = transaction_csv_lines
SELECT *, coalesce(list_has_all(
    map_keys(record), ['transaction_id', 'customer_id', 'amount', 'currency', 'timestamp', 'category']), false) AS fits
FROM csv_records
