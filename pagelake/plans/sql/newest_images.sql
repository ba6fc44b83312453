-- The image stored for each record: its newest status-200 response.
SELECT a.entity, a.item_id AS id, s.file_stem || '/imagens/' || a.item_id || '.jpg' AS path, a.run_id,
       CAST(octet_length(a.body) AS BIGINT) AS size, md5(a.body) AS body_md5
FROM (SELECT DISTINCT ON (fetch_id) * FROM asset_fetches) a JOIN entity_specs s USING (entity)
WHERE a.status = 200 AND a.item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.entity, a.item_id ORDER BY a.requested_at DESC, a.fetch_id DESC) = 1
