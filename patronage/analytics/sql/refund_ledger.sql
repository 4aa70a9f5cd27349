WITH checked AS (
    SELECT *, coalesce(refund_id IS NOT NULL AND transaction_id IS NOT NULL AND amount > 0, false) AS valid
    FROM raw_refunds
), matched AS (
    SELECT r.row_no, transaction_id, customer_id, round(amount_in_eur * 100) AS paid,
        round_even(r.amount * rate * 100, 0) AS claimed
    FROM (SELECT * FROM checked WHERE valid QUALIFY row_no = min(row_no) OVER (PARTITION BY refund_id)) AS r
    LEFT JOIN transactions_in_eur USING (transaction_id)
    LEFT JOIN home_currencies USING (currency)
), settled AS (
    SELECT row_no, true AS is_first, customer_id, claimed,
        CASE WHEN paid IS NOT NULL THEN least(claimed, greatest(0, paid - coalesce(sum(claimed) OVER (
            PARTITION BY transaction_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)))
        END AS credited
    FROM matched
)
SELECT row_no, refund_id, transaction_id, amount,
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') AND timestamp NOT LIKE '0000%'
        THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS timestamp,
    CASE WHEN NOT valid THEN 'invalid' WHEN is_first IS NULL THEN 'duplicate_id'
        WHEN customer_id IS NULL THEN 'unmatched' WHEN credited IS NULL THEN 'unconverted'
        WHEN credited < claimed THEN 'excess' ELSE 'credited' END AS status,
    customer_id, claimed / 100 AS refund_eur, credited / 100 AS credited_eur
FROM checked LEFT JOIN settled USING (row_no)
