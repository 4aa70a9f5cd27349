-- The customer export followed by the feed, numbered as one export.
SELECT * REPLACE (row_number() OVER (ORDER BY received_at NULLS FIRST, feed_no, row_no) AS row_no)
FROM (SELECT * FROM raw_customers UNION ALL BY NAME SELECT * FROM customer_feed)
