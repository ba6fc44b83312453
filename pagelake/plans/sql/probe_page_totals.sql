-- Page total per run attempt and entity from its probe response.
WITH probes AS (
    SELECT * FROM (SELECT DISTINCT ON (fetch_id) * FROM page_fetches) WHERE kind = 'probe'
    QUALIFY row_number() OVER (PARTITION BY run_id, attempt, entity ORDER BY requested_at DESC, fetch_id DESC) = 1
), x AS (
    SELECT run_id, attempt, entity, coalesce(status < 400 AND json_valid(body), false) AS probe_ok, body FROM probes
)
SELECT run_id, attempt, entity, probe_ok,
       CASE WHEN NOT probe_ok THEN 1
            WHEN json_exists(body, '$.pagination') THEN coalesce(CAST(json_extract(body, '$.pagination.pageTotal') AS BIGINT), 1)
       END::BIGINT AS page_total,
       CASE WHEN probe_ok AND NOT json_exists(body, '$.pagination') THEN 'no pagination' END AS error
FROM x
