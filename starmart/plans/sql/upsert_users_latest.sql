-- Users after merging latest play states into the loaded users.
WITH ranked AS (
  SELECT CAST(CAST(userId AS INTEGER) AS VARCHAR) AS user_id, firstName AS first_name,
         lastName AS last_name, gender, level,
         ROW_NUMBER() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
                            firstName DESC, lastName DESC, gender DESC, level DESC) AS rn
  FROM play_log WHERE page = 'NextSong' AND userId <> ''
), latest AS (SELECT user_id, first_name, last_name, gender, level FROM ranked WHERE rn = 1),
kept AS (
  SELECT user_id, first_name, last_name, gender, level,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY level DESC NULLS LAST, first_name DESC NULLS LAST,
                            last_name DESC NULLS LAST, gender DESC NULLS LAST) AS rn
  FROM loaded_users WHERE user_id NOT IN (SELECT user_id FROM latest)
)
SELECT * FROM latest
UNION ALL SELECT user_id, first_name, last_name, gender, level FROM kept WHERE rn = 1
