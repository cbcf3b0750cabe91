-- Log lines whose event date is before the date in their file name, per file and event date.
WITH f AS (
  SELECT path, line, TRY_CAST(regexp_extract(path, '(?:^|/)(\d{4}-\d{2}-\d{2})-events-\d{3}\.json$', 1) AS DATE) AS file_date
  FROM log_lines
), l AS (
  SELECT path, file_date, json_extract_string(TRY_CAST(line AS JSON), '$.page') AS page,
         TRY_CAST(json_extract_string(TRY_CAST(line AS JSON), '$.ts') AS BIGINT) AS ms
  FROM f WHERE file_date IS NOT NULL AND ltrim(line) LIKE '{%'
), d AS (
  SELECT *, CAST(make_timestamp(ms * 1000) AS DATE) AS event_date FROM l WHERE ms IS NOT NULL
)
SELECT path, file_date, event_date, CAST(date_diff('day', event_date, file_date) AS INTEGER) AS days_late,
       COUNT(*) AS late_lines, COUNT(*) FILTER (WHERE page = 'NextSong') AS late_plays,
       CAST(epoch_ms(CAST(file_date AS TIMESTAMP)) - MIN(ms) AS BIGINT) AS max_delay_ms
FROM d WHERE event_date < file_date
GROUP BY path, file_date, event_date
