-- Every transaction row, valid or not, standardized.
SELECT * REPLACE (
    coalesce(upper(nullif(currency, '')), 'NA') AS currency,
    coalesce(lower(nullif(category, '')), 'NA') AS category,
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') AND timestamp NOT LIKE '0000%'
        THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS timestamp),
    raw.timestamp AS time_text
FROM raw_transactions AS raw
