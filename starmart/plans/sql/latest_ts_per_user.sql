-- Each known user's latest request time and the rows sharing it.
SELECT userId AS user_id, make_timestamp(MAX(ts) * 1000) AS latest_ts,
       COUNT(*) FILTER (WHERE ts = (SELECT MAX(ts) FROM play_log m WHERE m.userId = p.userId)) AS rows_at_latest
FROM play_log p WHERE userId <> '' GROUP BY userId
