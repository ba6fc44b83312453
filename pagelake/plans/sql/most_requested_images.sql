-- The ten records whose image is requested most often.
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, entity, item_id) AS INT) AS rank,
       entity, item_id, n_requests, n_runs
FROM (
    SELECT entity, item_id, count(*) AS n_requests, count(DISTINCT run_id) AS n_runs
    FROM (SELECT DISTINCT ON (fetch_id) * FROM asset_fetches)
    WHERE item_id IS NOT NULL GROUP BY entity, item_id
)
ORDER BY rank LIMIT 10
