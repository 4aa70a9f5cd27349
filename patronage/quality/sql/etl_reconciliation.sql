WITH counts AS (
    SELECT (SELECT count(*) FROM raw_transactions) AS raw_rows,
        (SELECT count(*) FROM valid_transactions) AS valid_rows,
        (SELECT count(*) FROM clean_transactions) AS cleaned_rows,
        (SELECT count(*) FROM clean_transactions WHERE currency = 'NA') AS na_currency_before,
        (SELECT count(*) FROM infer_currency WHERE currency = 'NA') AS na_currency_after,
        count(*) AS final_rows, count(*) - count(amount_in_eur) AS unconverted_rows
    FROM transactions_in_eur
)
SELECT raw_rows, raw_rows - valid_rows AS removed_invalid, valid_rows - cleaned_rows AS removed_duplicates,
    cleaned_rows, na_currency_before, na_currency_before - na_currency_after AS currencies_inferred,
    na_currency_after, cleaned_rows - final_rows AS removed_orphans, raw_rows - final_rows AS removed_total,
    final_rows, unconverted_rows
FROM counts
