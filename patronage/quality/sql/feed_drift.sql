WITH sides AS (
    SELECT false AS is_new, currency, category FROM clean_transactions
    UNION ALL
    SELECT true, currency, category FROM cleaned_feed
), counts AS (
    SELECT field, value, count(*) FILTER (NOT is_new) AS history_rows, count(*) FILTER (is_new) AS feed_rows
    FROM (SELECT is_new, unnest(['currency', 'category']) AS field, unnest([currency, category]) AS value FROM sides)
    GROUP BY ALL
), shares AS (
    SELECT *, history_rows / nullif(sum(history_rows) OVER (PARTITION BY field), 0) AS history_share,
        feed_rows / nullif(sum(feed_rows) OVER (PARTITION BY field), 0) AS feed_share
    FROM counts
)
SELECT *, sum(abs(history_share - feed_share)) OVER (PARTITION BY field) / 2 AS field_distance FROM shares
