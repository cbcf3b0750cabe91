-- Every play with its exact catalogue matches, unmatched plays once.
SELECT NULLIF(e.userId, '') AS user_id, make_timestamp(e.ts * 1000) AS start_time,
       e.sessionId AS session_id, e.song, e.artist, e.length, s.song_id, s.artist_id
FROM play_log e
LEFT JOIN song_catalog s ON s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length
WHERE e.page = 'NextSong'
