-- Every good log line (any prefix) parsed into staging types, with its source position.
WITH l AS (
  SELECT path, line_no, line, TRY_CAST(line AS JSON) AS j FROM log_lines
  WHERE NOT regexp_full_match(line, '\s*')
), v AS (
  SELECT path, line_no, j,
         NULLIF(json_extract_string(j, '$.itemInSession'), '') AS item_t,
         NULLIF(json_extract_string(j, '$.length'), '') AS length_t,
         NULLIF(json_extract_string(j, '$.registration'), '') AS reg_t,
         NULLIF(json_extract_string(j, '$.sessionId'), '') AS session_t,
         NULLIF(json_extract_string(j, '$.status'), '') AS status_t,
         NULLIF(json_extract_string(j, '$.ts'), '') AS ts_t,
         NULLIF(json_extract_string(j, '$.userId'), '') AS user_t
  FROM l WHERE j IS NOT NULL AND ltrim(line) LIKE '{%'
), ok AS (
  SELECT * FROM v
  WHERE (item_t IS NULL OR TRY_CAST(TRY_CAST(item_t AS DECIMAL(38,6)) AS INTEGER) IS NOT NULL AND TRY_CAST(item_t AS DECIMAL(38,6)) = floor(TRY_CAST(item_t AS DECIMAL(38,6))))
    AND (length_t IS NULL OR TRY_CAST(length_t AS DOUBLE) IS NOT NULL)
    AND (reg_t IS NULL OR TRY_CAST(TRY_CAST(reg_t AS DECIMAL(38,6)) AS BIGINT) IS NOT NULL AND TRY_CAST(reg_t AS DECIMAL(38,6)) = floor(TRY_CAST(reg_t AS DECIMAL(38,6))))
    AND (session_t IS NULL OR TRY_CAST(TRY_CAST(session_t AS DECIMAL(38,6)) AS INTEGER) IS NOT NULL AND TRY_CAST(session_t AS DECIMAL(38,6)) = floor(TRY_CAST(session_t AS DECIMAL(38,6))))
    AND (status_t IS NULL OR TRY_CAST(TRY_CAST(status_t AS DECIMAL(38,6)) AS INTEGER) IS NOT NULL AND TRY_CAST(status_t AS DECIMAL(38,6)) = floor(TRY_CAST(status_t AS DECIMAL(38,6))))
    AND (ts_t IS NULL OR TRY_CAST(TRY_CAST(ts_t AS DECIMAL(38,6)) AS BIGINT) IS NOT NULL AND TRY_CAST(ts_t AS DECIMAL(38,6)) = floor(TRY_CAST(ts_t AS DECIMAL(38,6))))
    AND (user_t IS NULL OR TRY_CAST(TRY_CAST(user_t AS DECIMAL(38,6)) AS INTEGER) IS NOT NULL AND TRY_CAST(user_t AS DECIMAL(38,6)) = floor(TRY_CAST(user_t AS DECIMAL(38,6))))
)
SELECT json_extract_string(j, '$.artist') AS artist, json_extract_string(j, '$.auth') AS auth,
       json_extract_string(j, '$.firstName') AS firstName, json_extract_string(j, '$.gender') AS gender,
       CAST(CAST(item_t AS DECIMAL(38,6)) AS INTEGER) AS itemInSession,
       json_extract_string(j, '$.lastName') AS lastName, CAST(length_t AS DOUBLE) AS length,
       json_extract_string(j, '$.level') AS level, json_extract_string(j, '$.location') AS location,
       json_extract_string(j, '$.method') AS method, json_extract_string(j, '$.page') AS page,
       CAST(CAST(reg_t AS DECIMAL(38,6)) AS BIGINT) AS registration,
       CAST(CAST(session_t AS DECIMAL(38,6)) AS INTEGER) AS sessionId,
       json_extract_string(j, '$.song') AS song,
       CAST(CAST(status_t AS DECIMAL(38,6)) AS INTEGER) AS status,
       make_timestamp(CAST(CAST(ts_t AS DECIMAL(38,6)) AS BIGINT) * 1000) AS ts,
       json_extract_string(j, '$.userAgent') AS userAgent,
       CAST(CAST(user_t AS DECIMAL(38,6)) AS INTEGER) AS userId,
       path, line_no
FROM ok
