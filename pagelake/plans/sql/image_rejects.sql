-- Image responses that are not stored, with the reason.
SELECT fetch_id, run_id, entity, item_id, item_name, url, status,
       CASE WHEN item_id IS NULL THEN 'null id'
            WHEN status IS NULL THEN 'no response'
            ELSE 'http ' || status END AS reason
FROM (SELECT DISTINCT ON (fetch_id) * FROM asset_fetches)
WHERE item_id IS NULL OR status IS DISTINCT FROM 200
