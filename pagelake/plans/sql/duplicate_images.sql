-- Image contents shared by several records.
SELECT md5(body) AS body_md5, CAST(first(octet_length(body)) AS BIGINT) AS size,
       count(DISTINCT (entity, item_id)) AS n_records, count(*) AS n_responses
FROM (SELECT DISTINCT ON (fetch_id) * FROM asset_fetches)
WHERE status = 200 AND item_id IS NOT NULL AND body IS NOT NULL
GROUP BY md5(body)
HAVING count(DISTINCT (entity, item_id)) > 1
