-- New fact rows: matched plays not yet loaded, keyed after the largest loaded id.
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
)
SELECT CAST((SELECT COALESCE(MAX(songplay_id), 0) FROM loaded_plays)
            + ROW_NUMBER() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST,
                                 level NULLS FIRST, song_id NULLS FIRST, artist_id NULLS FIRST,
                                 session_id NULLS FIRST, location NULLS FIRST,
                                 user_agent NULLS FIRST) AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM fresh
