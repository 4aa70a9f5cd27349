-- substitute: raw_transactions = numbered_transaction_feed
SELECT * FROM rfm_features
