-- Distinct user tuples of plays by users NOT IN the users table.
SELECT DISTINCT CAST(CAST(NULLIF(userId, '') AS INTEGER) AS VARCHAR) AS user_id,
       firstName AS first_name, lastName AS last_name, gender, level
FROM play_log
WHERE page = 'NextSong'
  AND (CAST(CAST(NULLIF(userId, '') AS INTEGER) AS VARCHAR) NOT IN (SELECT user_id FROM loaded_users)
       OR NOT EXISTS (SELECT 1 FROM loaded_users))
