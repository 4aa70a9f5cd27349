SELECT customer_id, total_spend, rank() OVER top AS spend_rank, cume_dist() OVER top AS top_customer_share,
    sum(total_spend) OVER top / nullif(sum(total_spend) OVER (), 0) AS top_spend_share
FROM rfm_features
WINDOW top AS (ORDER BY total_spend DESC)
