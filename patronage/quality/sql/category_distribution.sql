SELECT category, count(*) AS len, rank() OVER (ORDER BY count(*) DESC) AS position
FROM clean_transactions
GROUP BY category
