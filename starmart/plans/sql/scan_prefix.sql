-- Raw log lines whose object key starts with 'log_data'.
SELECT path, line_no, line FROM log_lines WHERE starts_with(path, 'log_data')
