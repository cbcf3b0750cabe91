-- Rows each star table gains when loaded on top of the earlier load's state.
-- An append with a NULL in a required column adds nothing and stops the later ones.
WITH sp AS (WITH pairs AS (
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
FROM fresh),
u AS (WITH ranked AS (
  SELECT CAST(CAST(userId AS INTEGER) AS VARCHAR) AS user_id,
         firstName AS first_name, lastName AS last_name, gender, level,
         ROW_NUMBER() OVER (PARTITION BY userId
                            ORDER BY ts DESC NULLS FIRST, sessionId DESC, itemInSession DESC,
                                     firstName DESC, lastName DESC, gender DESC, level DESC) AS rn
  FROM play_log
  WHERE page = 'NextSong' AND userId <> ''
)
SELECT user_id, first_name, last_name, gender, level FROM ranked WHERE rn = 1),
s AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
a AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog),
t AS (WITH keys AS (
  SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM play_log WHERE ts IS NOT NULL
)
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM keys
WHERE start_time NOT IN (SELECT start_time FROM loaded_time_keys)),
ok AS (
  SELECT NOT EXISTS (SELECT 1 FROM sp WHERE start_time IS NULL OR user_id IS NULL OR song_id IS NULL OR artist_id IS NULL) AS sp_ok,
         NOT EXISTS (SELECT 1 FROM u WHERE user_id IS NULL OR first_name IS NULL) AS u_ok,
         NOT EXISTS (SELECT 1 FROM s WHERE song_id IS NULL OR title IS NULL OR artist_id IS NULL) AS s_ok,
         NOT EXISTS (SELECT 1 FROM a WHERE artist_id IS NULL OR artist_name IS NULL) AS a_ok,
         NOT EXISTS (SELECT 1 FROM t WHERE start_time IS NULL) AS t_ok
)
SELECT 'songplays' AS table_name, CAST(CASE WHEN sp_ok THEN (SELECT COUNT(*) FROM sp) ELSE 0 END AS BIGINT) AS rows_added FROM ok
UNION ALL SELECT 'users', CAST(CASE WHEN sp_ok AND u_ok THEN (SELECT COUNT(*) FROM u) ELSE 0 END AS BIGINT) FROM ok
UNION ALL SELECT 'songs', CAST(CASE WHEN sp_ok AND u_ok AND s_ok THEN (SELECT COUNT(*) FROM s) ELSE 0 END AS BIGINT) FROM ok
UNION ALL SELECT 'artists', CAST(CASE WHEN sp_ok AND u_ok AND s_ok AND a_ok THEN (SELECT COUNT(*) FROM a) ELSE 0 END AS BIGINT) FROM ok
UNION ALL SELECT 'time', CAST(CASE WHEN sp_ok AND u_ok AND s_ok AND a_ok AND t_ok THEN (SELECT COUNT(*) FROM t) ELSE 0 END AS BIGINT) FROM ok
