SELECT coalesce(period, 'ALL') AS month, coalesce(c.country, 'ALL') AS country, coalesce(t.category, 'ALL') AS category,
    count(*) AS transactions, count(DISTINCT customer_id) AS customers,
    coalesce(sum(cents), 0) / 100 AS revenue_eur, count(*) - count(cents) AS unconverted
FROM (SELECT *, coalesce(left(day::VARCHAR, 7), 'unknown') AS period FROM sales) AS t
JOIN clean_customers AS c USING (customer_id)
GROUP BY CUBE (period, c.country, t.category)
HAVING count(*) > 0
