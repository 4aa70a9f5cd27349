SELECT customer_id, category, count(*) AS transactions, coalesce(sum(cents), 0) / 100 AS spend_eur,
    coalesce(sum(cents), 0) / nullif(sum(sum(cents)) OVER (PARTITION BY customer_id), 0) AS spend_share,
    row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) AS preference_rank
FROM sales
GROUP BY customer_id, category
