WITH marked AS (
    SELECT *, coalesce(day - lag(day) OVER (PARTITION BY customer_id ORDER BY timestamp) >= 50, true) AS starts
    FROM sales WHERE day IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY timestamp) AS spell_no FROM marked
), spells AS (
    SELECT customer_id, spell_no, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS transactions,
        coalesce(sum(cents), 0) / 100 AS spend_eur
    FROM numbered GROUP BY ALL
)
SELECT *, coalesce(lead(started_at) OVER (PARTITION BY customer_id ORDER BY spell_no), max(ended_at) OVER ())::DATE
        - ended_at::DATE AS idle_days,
    idle_days >= 50 AS churned
FROM spells
