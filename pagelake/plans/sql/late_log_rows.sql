-- Log rows that arrived more than an hour after their request ended.
WITH r AS (
    SELECT 'page_fetches' AS source, fetch_id, run_id, requested_at, elapsed_ms, logged_at
    FROM (SELECT DISTINCT ON (fetch_id) * FROM page_fetches)
    UNION ALL
    SELECT 'asset_fetches', fetch_id, run_id, requested_at, elapsed_ms, logged_at
    FROM (SELECT DISTINCT ON (fetch_id) * FROM asset_fetches)
)
SELECT source, fetch_id, run_id, requested_at, logged_at,
       CAST(floor((epoch_us(logged_at) - epoch_us(requested_at)) / 60000000) AS BIGINT) AS lag_minutes
FROM r
WHERE logged_at > requested_at + to_milliseconds(elapsed_ms) + INTERVAL 1 HOUR
