-- Planned page requests that failed, with the reason.
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM page_fetches),
probes AS (
    SELECT * FROM f WHERE kind = 'probe'
    QUALIFY row_number() OVER (PARTITION BY run_id, attempt, entity ORDER BY requested_at DESC, fetch_id DESC) = 1
), totals AS (
    SELECT run_id, attempt, entity,
           CASE WHEN NOT coalesce(status < 400 AND json_valid(body), false) THEN 1
                WHEN json_exists(body, '$.pagination') THEN coalesce(CAST(json_extract(body, '$.pagination.pageTotal') AS BIGINT), 1)
           END AS page_total
    FROM probes
), plan AS (
    SELECT run_id, attempt, entity, CAST(unnest(range(1, page_total + 1)) AS INT) AS page_no
    FROM totals WHERE page_total >= 1
), pages AS (
    SELECT run_id, attempt, entity, page_no, fetch_id, status, error,
           coalesce(status < 400 AND json_valid(body), false) AS ok
    FROM f WHERE kind = 'page'
    QUALIFY row_number() OVER (PARTITION BY run_id, attempt, entity, page_no ORDER BY ok DESC, requested_at DESC, fetch_id DESC) = 1
)
SELECT plan.run_id, plan.attempt, plan.entity, plan.page_no, pages.fetch_id, pages.status, pages.error,
       CASE WHEN pages.status IS NULL THEN 'no response'
            WHEN pages.status >= 400 THEN 'http ' || pages.status
            ELSE 'bad body' END AS reason
FROM plan LEFT JOIN pages USING (run_id, attempt, entity, page_no)
WHERE NOT coalesce(pages.ok, false)
