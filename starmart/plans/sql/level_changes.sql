-- Every change of level between a user's consecutive distinct requests.
WITH e AS (
  SELECT *, LAG(level) OVER w AS prev_level, ROW_NUMBER() OVER w AS rn
  FROM (SELECT DISTINCT * FROM play_log WHERE userId <> '')
  WINDOW w AS (PARTITION BY userId ORDER BY ts NULLS FIRST, sessionId NULLS FIRST,
               itemInSession NULLS FIRST, level NULLS FIRST)
)
SELECT userId AS user_id, make_timestamp(ts * 1000) AS changed_at, prev_level AS from_level,
       level AS to_level,
       CASE WHEN prev_level = 'free' AND level = 'paid' THEN 'upgrade'
            WHEN prev_level = 'paid' AND level = 'free' THEN 'downgrade' ELSE 'other' END AS direction
FROM e WHERE rn > 1 AND level IS DISTINCT FROM prev_level
