-- Readable transaction records whose time parses, in the form of the raw export.
-- substitute: raw_transactions = load_transaction_csv
SELECT line_no AS row_no, transaction_id, customer_id, loaded.amount, loaded.currency, loaded.timestamp, loaded.category
FROM load_transaction_csv AS loaded
WHERE line_no IN (SELECT line_no FROM standardized_transactions WHERE time_text IS NULL OR timestamp IS NOT NULL)
