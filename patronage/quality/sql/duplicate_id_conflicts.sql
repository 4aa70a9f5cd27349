SELECT transaction_id, count(*) AS copies, min(row_no) AS kept_row_no,
    count(DISTINCT (amount, category, currency, customer_id, timestamp)) AS versions,
    list_sort(list_distinct([
        if(count(DISTINCT amount) > 1, 'amount', NULL),
        if(count(DISTINCT category) > 1, 'category', NULL),
        if(count(DISTINCT currency) > 1, 'currency', NULL),
        if(count(DISTINCT customer_id) > 1, 'customer_id', NULL),
        if(count(DISTINCT [timestamp]) > 1, 'timestamp', NULL)])) AS differing_fields,
    first(country ORDER BY row_no) IS NULL AND count(country) > 0 AS lost_to_orphan
FROM valid_transactions LEFT JOIN clean_customers USING (customer_id)
GROUP BY transaction_id
HAVING count(*) > 1
