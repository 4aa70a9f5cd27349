SELECT country, count(*) AS len, row_number() OVER (ORDER BY country) AS position
FROM clean_customers
GROUP BY country
