WITH buys AS (
    SELECT customer_id, category, count(*) OVER (PARTITION BY category) AS buyers
    FROM (SELECT DISTINCT customer_id, category FROM sales WHERE category <> 'NA')
)
SELECT one.category, other.category AS other_category, count(*) AS customers_both,
    count(*) / one.buyers AS confidence,
    confidence / (other.buyers / (SELECT count(DISTINCT customer_id) FROM buys)) AS lift
FROM buys AS one JOIN buys AS other ON one.customer_id = other.customer_id AND one.category <> other.category
GROUP BY one.category, other.category, one.buyers, other.buyers
