WITH RECURSIVE links AS (
    SELECT DISTINCT one.customer_id, other.customer_id AS linked
    FROM valid_customers AS one JOIN valid_customers AS other USING (email)
    WHERE email <> ''
), reachable(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM clean_customers
    UNION
    SELECT reachable.customer_id, linked FROM reachable JOIN links ON reached = links.customer_id
)
SELECT reachable.customer_id, min(reached) AS cluster_id, count(*) AS cluster_size,
    coalesce(sum(round(total_spend * 100)), 0) / 100 AS cluster_spend_eur
FROM reachable LEFT JOIN rfm_features AS rfm ON reached = rfm.customer_id
GROUP BY reachable.customer_id
