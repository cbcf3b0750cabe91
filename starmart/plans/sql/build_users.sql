-- Each known user's attributes as of their latest play.
WITH ranked AS (
  SELECT CAST(CAST(userId AS INTEGER) AS VARCHAR) AS user_id,
         firstName AS first_name, lastName AS last_name, gender, level,
         ROW_NUMBER() OVER (PARTITION BY userId
                            ORDER BY ts DESC NULLS FIRST, sessionId DESC, itemInSession DESC,
                                     firstName DESC, lastName DESC, gender DESC, level DESC) AS rn
  FROM play_log
  WHERE page = 'NextSong' AND userId <> ''
)
SELECT user_id, first_name, last_name, gender, level FROM ranked WHERE rn = 1
