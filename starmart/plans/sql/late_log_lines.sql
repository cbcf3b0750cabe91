-- Log lines whose event date is before the date in their file name.
WITH l AS (
  SELECT path, line_no,
         CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\d{4}-\d{2}-\d{2})-events-\d{3}\.json$', 1) AS DATE) AS file_date,
         TRY_CAST(TRY_CAST(json_extract_string(TRY_CAST(line AS JSON), '$.ts') AS DECIMAL(38,6)) AS BIGINT) AS ms
  FROM log_lines
  WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '\d{4}-\d{2}-\d{2}-events-\d{3}\.json$')
    AND ltrim(line) LIKE '{%'
)
SELECT path, line_no, file_date, CAST(make_timestamp(ms * 1000) AS DATE) AS event_date,
       CAST(date_diff('day', CAST(make_timestamp(ms * 1000) AS DATE), file_date) AS INTEGER) AS days_late
FROM l WHERE ms IS NOT NULL AND CAST(make_timestamp(ms * 1000) AS DATE) < file_date
