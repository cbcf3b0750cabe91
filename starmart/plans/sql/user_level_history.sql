-- Periods of unchanged level per user.
WITH e AS (
  SELECT userId, ts, level,
         CASE WHEN ROW_NUMBER() OVER w = 1 OR level IS DISTINCT FROM LAG(level) OVER w THEN 1 ELSE 0 END AS is_new,
         sessionId, itemInSession
  FROM (SELECT DISTINCT * FROM play_log WHERE userId <> '')
  WINDOW w AS (PARTITION BY userId ORDER BY ts NULLS FIRST, sessionId NULLS FIRST,
               itemInSession NULLS FIRST, level NULLS FIRST)
), p AS (
  SELECT *, SUM(is_new) OVER (PARTITION BY userId ORDER BY ts NULLS FIRST, sessionId NULLS FIRST,
               itemInSession NULLS FIRST, level NULLS FIRST ROWS UNBOUNDED PRECEDING) AS period
  FROM e
), g AS (
  SELECT userId, period, MIN(level) AS level, MIN(ts) AS first_ts, COUNT(*) AS events
  FROM p GROUP BY userId, period
)
SELECT userId AS user_id, level, make_timestamp(first_ts * 1000) AS valid_from,
       make_timestamp(LEAD(first_ts) OVER (PARTITION BY userId ORDER BY period) * 1000) AS valid_to,
       events
FROM g
