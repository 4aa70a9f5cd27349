WITH waits AS (
    SELECT country, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next_day,
        coalesce(next_day, max(day) OVER ()) - day AS days
    FROM (SELECT DISTINCT customer_id, day FROM sales WHERE day IS NOT NULL) JOIN clean_customers USING (customer_id)
), lengths AS (
    SELECT country, days, (sum(count(*)) OVER (PARTITION BY country ORDER BY days DESC))::BIGINT AS at_risk,
        count(next_day) AS repurchases, count(*) - count(next_day) AS censored
    FROM waits GROUP BY country, days
)
SELECT *, product(1 - repurchases / at_risk) OVER (PARTITION BY country ORDER BY days) AS survival FROM lengths
