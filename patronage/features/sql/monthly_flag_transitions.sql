WITH states AS (
    SELECT snapshot_date, customer_id,
        CASE WHEN is_churning AND is_high_value THEN 'churning_high_value' WHEN is_churning THEN 'churning'
            WHEN is_high_value THEN 'active_high_value' ELSE 'active' END AS state
    FROM monthly_feature_snapshots
)
SELECT later.snapshot_date, coalesce(earlier.state, 'new') AS from_state, later.state AS to_state,
    count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY later.snapshot_date, earlier.state) AS share_of_from_state
FROM states AS later
ASOF LEFT JOIN states AS earlier
    ON later.customer_id = earlier.customer_id AND later.snapshot_date > earlier.snapshot_date
GROUP BY later.snapshot_date, earlier.state, later.state
