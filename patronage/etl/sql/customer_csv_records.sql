-- substitute: csv_lines = customer_csv_lines
SELECT *, coalesce(list_has_all(map_keys(record), ['customer_id', 'country', 'signup_date', 'email']), false) AS fits
FROM csv_records
