-- JSON keys and value types of the raw log, and whether the path mapping reads the key.
WITH objects AS (
  SELECT path, CAST(line AS JSON) AS j FROM log_lines
  WHERE json_valid(line) AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
), keys AS (
  SELECT path, j, unnest(json_keys(j)) AS key FROM objects
), typed AS (
  SELECT path, key, json_type(j, '$."' || key || '"') AS t FROM keys
)
SELECT key,
       CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('NULL', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(t)
            ELSE 'number' END AS value_type,
       count(*) AS lines, count(DISTINCT path) AS files,
       key IN (SELECT regexp_extract(path, '^\$\[''(.*)''\]$', 1) FROM json_paths) AS mapped
FROM typed GROUP BY ALL
