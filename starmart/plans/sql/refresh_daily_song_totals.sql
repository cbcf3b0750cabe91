-- Totals over loaded and new fact rows; a total is refreshed if a new row has its date and song.
WITH pairs AS (
  SELECT make_timestamp(e.ts * 1000) AS start_time,
         CAST(CAST(e.userId AS INTEGER) AS VARCHAR) AS user_id,
         e.level, s.song_id, s.artist_id,
         CAST(e.sessionId AS VARCHAR) AS session_id,
         e.location, e.userAgent AS user_agent
  FROM play_log e
  JOIN song_catalog s ON s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length
  WHERE e.page = 'NextSong' AND e.userId <> ''
), fresh AS (
  SELECT * FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM loaded_plays l
                    WHERE l.user_id = p.user_id AND l.start_time = p.start_time
                      AND l.session_id = p.session_id)
), facts AS (
  SELECT CAST(start_time AS DATE) AS play_date, song_id, user_id, false AS is_new FROM loaded_plays
  UNION ALL SELECT CAST(start_time AS DATE), song_id, user_id, true FROM fresh
)
SELECT play_date, song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, bool_or(is_new) AS refreshed
FROM facts GROUP BY 1, 2
