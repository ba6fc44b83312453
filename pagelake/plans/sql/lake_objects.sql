-- Every stored object with its top folder and whether it is a JSON file.
SELECT object_name, split_part(object_name, '/', 1) AS top_folder, ends_with(object_name, '.json') AS is_json,
       min(landed_at) AS landed_at
FROM lake_pages GROUP BY object_name
