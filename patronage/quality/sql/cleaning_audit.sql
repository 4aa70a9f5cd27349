WITH counts AS (
    SELECT 'customers' AS source, count(*) AS rows_in, count(*) - count(DISTINCT [customer_id]) AS duplicate_ids,
        (SELECT count(*) FROM clean_customers) AS rows_out
    FROM raw_customers
    UNION ALL
    SELECT 'transactions', count(*), count(*) - count(DISTINCT [transaction_id]),
        (SELECT count(*) FROM clean_transactions)
    FROM raw_transactions
)
SELECT *, rows_in - rows_out AS rows_removed,
    round_even(1000 * rows_removed / nullif(rows_in, 0), 0) / 10 AS removed_pct
FROM counts
