-- Plays without an exact match that match loosely on text and length.
WITH p AS (
  SELECT * FROM play_log e WHERE e.page = 'NextSong'
    AND NOT EXISTS (SELECT 1 FROM song_catalog s
                    WHERE s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length)
)
SELECT NULLIF(p.userId, '') AS user_id, make_timestamp(p.ts * 1000) AS start_time,
       p.sessionId AS session_id, p.song, p.artist, p.length, s.song_id, s.duration
FROM p JOIN song_catalog s
  ON lower(trim(s.title)) = lower(trim(p.song)) AND lower(trim(s.artist_name)) = lower(trim(p.artist))
 AND abs(s.duration - p.length) <= 0.0001
