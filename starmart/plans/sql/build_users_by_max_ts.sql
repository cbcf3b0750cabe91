-- Attributes of every row at each known user's latest request of any page.
SELECT CAST(CAST(userId AS INTEGER) AS VARCHAR) AS user_id,
       firstName AS first_name, lastName AS last_name, gender, level
FROM play_log e
WHERE userId <> ''
  AND ts = (SELECT MAX(ts) FROM play_log m WHERE m.userId = e.userId)
