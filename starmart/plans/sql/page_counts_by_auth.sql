-- Requests, users and 404 errors per page and login state.
SELECT page, auth, COUNT(*) AS requests,
       COUNT(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users,
       COUNT(CASE WHEN status = 404 THEN 1 END) AS errors
FROM play_log GROUP BY page, auth
