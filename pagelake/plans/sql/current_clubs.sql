-- Current table of the clubs entity: newest item per id over its '.json' snapshots.
WITH rows AS (
    SELECT object_name, page_pos, content FROM lake_pages
    WHERE starts_with(object_name, 'clube/') AND ends_with(object_name, '.json')
), pages AS (
    SELECT object_name, row_number() OVER (PARTITION BY object_name ORDER BY page_pos) AS page_no, content AS page
    FROM rows WHERE page_pos IS NOT NULL
    UNION ALL
    SELECT object_name, i + 1 AS page_no, json_extract(content, '$[' || i || ']') AS page
    FROM (SELECT object_name, content, unnest(range(CAST(json_array_length(content) AS BIGINT))) AS i FROM rows WHERE page_pos IS NULL)
), items AS (
    SELECT object_name AS file_name,
           regexp_extract(substr(object_name, 7), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS file_date,
           page_no, i AS item_pos, json_extract(page, '$.items[' || i || ']') AS item
    FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(page, '$.items'), 0) AS BIGINT))) AS i FROM pages)
)
SELECT CAST(json_extract(item, '$.id') AS BIGINT) AS id,
       json_extract_string(item, '$.name') AS name,
       CAST(json_extract(item, '$.league') AS BIGINT) AS league,
       CAST(json_extract(item, '$.founded') AS BIGINT) AS founded,
       file_name, file_date
FROM items
QUALIFY row_number() OVER (
    PARTITION BY CAST(json_extract(item, '$.id') AS BIGINT)
    ORDER BY file_date DESC, page_no, item_pos, file_name) = 1
