-- Per run and entity: probes, pages and images with their failures.
WITH p AS (
    SELECT run_id, entity, kind,
           (status IS NULL OR status >= 400 OR NOT coalesce(json_valid(body), false)) AS failed
    FROM (SELECT DISTINCT ON (fetch_id) * FROM page_fetches)
), a AS (
    SELECT run_id, entity, coalesce(status = 200, false) AND item_id IS NOT NULL AS stored
    FROM (SELECT DISTINCT ON (fetch_id) * FROM asset_fetches)
)
SELECT run_id, entity,
       CAST(sum(probes) AS BIGINT) AS probes, CAST(sum(probes_failed) AS BIGINT) AS probes_failed,
       CAST(sum(pages) AS BIGINT) AS pages, CAST(sum(pages_failed) AS BIGINT) AS pages_failed,
       CAST(sum(assets) AS BIGINT) AS assets, CAST(sum(assets_stored) AS BIGINT) AS assets_stored,
       CAST(sum(assets_failed) AS BIGINT) AS assets_failed
FROM (
    SELECT run_id, entity, CAST(kind = 'probe' AS INT) AS probes, CAST(kind = 'probe' AND failed AS INT) AS probes_failed,
           CAST(kind = 'page' AS INT) AS pages, CAST(kind = 'page' AND failed AS INT) AS pages_failed,
           0 AS assets, 0 AS assets_stored, 0 AS assets_failed
    FROM p
    UNION ALL
    SELECT run_id, entity, 0, 0, 0, 0, 1, CAST(stored AS INT), CAST(NOT stored AS INT) FROM a
)
GROUP BY run_id, entity
