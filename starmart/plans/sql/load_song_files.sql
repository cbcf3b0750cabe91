-- Catalogue file lines parsed by key name into staging types.
WITH l AS (
  SELECT CAST(line AS JSON) AS j
  FROM (SELECT unnest(string_split(body, chr(10))) AS line FROM song_docs)
  WHERE NOT regexp_full_match(line, '\s*')
)
SELECT CAST(CAST(NULLIF(json_extract_string(j, '$.num_songs'), '') AS DECIMAL(38,6)) AS INTEGER) AS num_songs,
       json_extract_string(j, '$.artist_id') AS artist_id,
       CAST(NULLIF(json_extract_string(j, '$.artist_latitude'), '') AS DOUBLE) AS artist_latitude,
       CAST(NULLIF(json_extract_string(j, '$.artist_longitude'), '') AS DOUBLE) AS artist_longitude,
       json_extract_string(j, '$.artist_location') AS artist_location,
       json_extract_string(j, '$.artist_name') AS artist_name,
       json_extract_string(j, '$.song_id') AS song_id, json_extract_string(j, '$.title') AS title,
       CAST(NULLIF(json_extract_string(j, '$.duration'), '') AS DOUBLE) AS duration,
       CAST(CAST(NULLIF(json_extract_string(j, '$.year'), '') AS DECIMAL(38,6)) AS INTEGER) AS year
FROM l
