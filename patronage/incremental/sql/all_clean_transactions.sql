-- The export followed by the feed, cleaned but not yet matched with customers.
-- substitute: raw_transactions = all_raw_transactions
SELECT * FROM clean_transactions
