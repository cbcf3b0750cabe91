-- Known users' plays whose user, time and session are not in the fact table.
SELECT CAST(CAST(e.userId AS INTEGER) AS VARCHAR) AS user_id,
       make_timestamp(e.ts * 1000) AS start_time,
       CAST(e.sessionId AS VARCHAR) AS session_id, e.song, e.artist
FROM play_log e
WHERE e.page = 'NextSong' AND e.userId <> ''
  AND NOT EXISTS (SELECT 1 FROM loaded_plays l
                  WHERE l.user_id = CAST(CAST(e.userId AS INTEGER) AS VARCHAR)
                    AND l.start_time = make_timestamp(e.ts * 1000)
                    AND l.session_id = CAST(e.sessionId AS VARCHAR))
