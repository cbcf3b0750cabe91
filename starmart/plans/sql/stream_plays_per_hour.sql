-- Plays and listeners per UTC hour over log lines under 'log_data/'.
WITH p AS (
  SELECT TRY_CAST(line AS JSON) AS j FROM log_lines
  WHERE starts_with(path, 'log_data/') AND NOT regexp_full_match(line, '\s*')
), e AS (
  SELECT make_timestamp(CAST(CAST(json_extract_string(j, '$.ts') AS DECIMAL(38,6)) AS BIGINT) * 1000) AS ts,
         NULLIF(json_extract_string(j, '$.userId'), '') AS user_t
  FROM p WHERE j IS NOT NULL AND json_extract_string(j, '$.page') = 'NextSong'
)
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS plays, COUNT(DISTINCT CAST(CAST(user_t AS DECIMAL(38,6)) AS INTEGER)) AS listeners
FROM e GROUP BY 1, 2
