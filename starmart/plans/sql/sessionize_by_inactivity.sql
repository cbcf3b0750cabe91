-- Activity sessions per user split at gaps over thirty minutes.
WITH e AS (
  SELECT userId, ts, page,
         CASE WHEN LAG(ts) OVER w IS NULL OR ts - LAG(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS is_start,
         sessionId, itemInSession, level
  FROM (SELECT DISTINCT * FROM play_log WHERE userId <> '')
  WINDOW w AS (PARTITION BY userId ORDER BY ts NULLS FIRST, sessionId NULLS FIRST,
               itemInSession NULLS FIRST, level NULLS FIRST)
), s AS (
  SELECT *, SUM(is_start) OVER (PARTITION BY userId ORDER BY ts NULLS FIRST, sessionId NULLS FIRST,
               itemInSession NULLS FIRST, level NULLS FIRST ROWS UNBOUNDED PRECEDING) AS session_no
  FROM e
)
SELECT userId AS user_id, CAST(session_no AS INTEGER) AS session_no,
       make_timestamp(MIN(ts) * 1000) AS started_at, make_timestamp(MAX(ts) * 1000) AS ended_at,
       COUNT(*) AS events, COUNT(CASE WHEN page = 'NextSong' THEN 1 END) AS plays
FROM s GROUP BY 1, 2
