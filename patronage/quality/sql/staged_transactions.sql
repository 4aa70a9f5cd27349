-- The cleaned transactions twice: before and after currency inference.
SELECT 'cleaned' AS stage, * FROM clean_transactions
UNION ALL
SELECT 'inferred', * EXCLUDE (currency_inferred) FROM infer_currency
