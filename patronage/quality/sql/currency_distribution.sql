SELECT stage, currency, count(*) AS len, rank() OVER (PARTITION BY stage ORDER BY count(*) DESC) AS position
FROM staged_transactions
GROUP BY stage, currency
