-- Each raw log object as one text.
SELECT path, string_agg(line, chr(10) ORDER BY line_no) AS text FROM log_lines GROUP BY path
