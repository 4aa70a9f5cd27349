SELECT customer_id, day AS last_purchase_date, day + 50 AS alert_date,
    lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS returned_on
FROM (SELECT DISTINCT customer_id, timestamp::DATE AS day FROM stream_etl_transactions WHERE timestamp IS NOT NULL)
QUALIFY coalesce(returned_on, max(day) OVER ()) >= alert_date
