-- Requests, 404 errors and their share per UTC day.
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS request_date, COUNT(*) AS requests,
       COUNT(CASE WHEN status = 404 THEN 1 END) AS errors,
       COUNT(CASE WHEN status = 404 THEN 1 END) / COUNT(*) AS error_rate
FROM play_log GROUP BY 1
