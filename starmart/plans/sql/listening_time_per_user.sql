-- Per-user requests, plays, listening seconds, first and last play.
SELECT userId AS user_id, COUNT(*) AS requests,
       COUNT(CASE WHEN page = 'NextSong' THEN 1 END) AS plays,
       COALESCE(SUM(CASE WHEN page = 'NextSong' THEN length END), 0.0) AS listen_seconds,
       MIN(CASE WHEN page = 'NextSong' THEN make_timestamp(ts * 1000) END) AS first_play,
       MAX(CASE WHEN page = 'NextSong' THEN make_timestamp(ts * 1000) END) AS last_play
FROM (SELECT DISTINCT * FROM play_log WHERE userId <> '') GROUP BY userId
