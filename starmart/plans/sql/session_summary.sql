-- One summary row per app session.
SELECT sessionId AS session_id,
       MIN(CASE WHEN userId <> '' THEN userId END) AS user_id,
       make_timestamp(MIN(ts) * 1000) AS started_at, make_timestamp(MAX(ts) * 1000) AS ended_at,
       COUNT(*) AS requests, COUNT(CASE WHEN page = 'NextSong' THEN 1 END) AS plays,
       COALESCE(SUM(CASE WHEN page = 'NextSong' THEN length END), 0.0) AS listen_seconds,
       COUNT(DISTINCT CASE WHEN page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
                           THEN (song, artist) END) AS distinct_songs
FROM (SELECT DISTINCT * FROM play_log) GROUP BY sessionId
