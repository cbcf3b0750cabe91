-- Log lines under 'log_data' parsed by the path mapping into staging types.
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
