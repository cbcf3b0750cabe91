-- Fact table after one full run from the raw deliveries into empty tables.
WITH ev AS (
WITH l AS (
  SELECT CAST(line AS JSON) AS j FROM log_lines
  WHERE starts_with(path, 'log_data') AND NOT regexp_full_match(line, '\s*')
)
SELECT json_extract_string(j, '$.artist') AS artist, json_extract_string(j, '$.auth') AS auth,
       json_extract_string(j, '$.firstName') AS firstName, json_extract_string(j, '$.gender') AS gender,
       CAST(CAST(NULLIF(json_extract_string(j, '$.itemInSession'), '') AS DECIMAL(38,6)) AS INTEGER) AS itemInSession,
       json_extract_string(j, '$.lastName') AS lastName,
       CAST(NULLIF(json_extract_string(j, '$.length'), '') AS DOUBLE) AS length,
       json_extract_string(j, '$.level') AS level, json_extract_string(j, '$.location') AS location,
       json_extract_string(j, '$.method') AS method, json_extract_string(j, '$.page') AS page,
       CAST(CAST(NULLIF(json_extract_string(j, '$.registration'), '') AS DECIMAL(38,6)) AS BIGINT) AS registration,
       CAST(CAST(NULLIF(json_extract_string(j, '$.sessionId'), '') AS DECIMAL(38,6)) AS INTEGER) AS sessionId,
       json_extract_string(j, '$.song') AS song,
       CAST(CAST(NULLIF(json_extract_string(j, '$.status'), '') AS DECIMAL(38,6)) AS INTEGER) AS status,
       make_timestamp(CAST(CAST(NULLIF(json_extract_string(j, '$.ts'), '') AS DECIMAL(38,6)) AS BIGINT) * 1000) AS ts,
       json_extract_string(j, '$.userAgent') AS userAgent,
       CAST(CAST(NULLIF(json_extract_string(j, '$.userId'), '') AS DECIMAL(38,6)) AS INTEGER) AS userId
FROM l
), so AS (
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
), pairs AS (
  SELECT e.ts AS start_time, CAST(e.userId AS VARCHAR) AS user_id, e.level, s.song_id, s.artist_id,
         CAST(e.sessionId AS VARCHAR) AS session_id, e.location, e.userAgent AS user_agent
  FROM ev e JOIN so s ON s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length
  WHERE e.page = 'NextSong' AND e.userId IS NOT NULL
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST, song_id NULLS FIRST,
                                 artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
                                 user_agent NULLS FIRST) AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM pairs
