WITH steps AS (SELECT DISTINCT userId, ts, page FROM play_log WHERE userId <> ''),
opened AS (
  SELECT u.userId, min(u.ts) AS ts FROM steps u JOIN steps a USING (userId)
  WHERE u.page = 'Upgrade' AND a.page = 'Roll Advert' AND a.ts < u.ts AND u.ts - a.ts <= 604800000 GROUP BY 1
), upgraded AS (
  SELECT s.userId, min(s.ts) AS ts FROM steps s JOIN steps u USING (userId) JOIN steps a USING (userId)
  WHERE s.page = 'Submit Upgrade' AND u.page = 'Upgrade' AND a.page = 'Roll Advert'
    AND a.ts < u.ts AND u.ts < s.ts AND s.ts - a.ts <= 604800000 GROUP BY 1
)
SELECT userId AS user_id, count(*) AS adverts,
       CASE WHEN any_value(s.ts) IS NOT NULL THEN 3 WHEN any_value(o.ts) IS NOT NULL THEN 2 ELSE 1 END AS furthest_step,
       CAST(epoch_ms(any_value(o.ts)) AS TIMESTAMP) AS opened_at, CAST(epoch_ms(any_value(s.ts)) AS TIMESTAMP) AS upgraded_at
FROM steps LEFT JOIN opened o USING (userId) LEFT JOIN upgraded s USING (userId)
WHERE page = 'Roll Advert' GROUP BY userId
