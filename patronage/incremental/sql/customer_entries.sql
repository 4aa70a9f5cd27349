-- Each customer's exported row, if any, and valid messages.
-- substitute: raw_customers = all_raw_customers
SELECT * FROM valid_customers
QUALIFY feed_no IS NOT NULL OR row_number() OVER (PARTITION BY customer_id ORDER BY row_no) = 1
