-- Size in bytes of each raw log object under 'log_data'.
SELECT path, CAST(SUM(octet_length(encode(line)) + 1) AS BIGINT) AS length
FROM log_lines WHERE starts_with(path, 'log_data') GROUP BY path
