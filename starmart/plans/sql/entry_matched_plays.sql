-- Known users' plays paired with every exactly matching catalogue record.
SELECT make_timestamp(e.ts * 1000) AS start_time,
       CAST(CAST(e.userId AS INTEGER) AS VARCHAR) AS user_id,
       e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS VARCHAR) AS session_id,
       e.location, e.userAgent AS user_agent
FROM play_log e
JOIN song_catalog s ON s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length
WHERE e.page = 'NextSong' AND e.userId <> ''
