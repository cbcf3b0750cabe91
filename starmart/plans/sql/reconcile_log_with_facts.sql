-- Per day: expected plays, loaded facts, and where the two disagree.
WITH e AS (
  SELECT DISTINCT userId AS u, epoch_ms(ts) AS t, CAST(sessionId AS VARCHAR) AS s
  FROM play_log l WHERE page = 'NextSong' AND userId <> '' AND EXISTS (
    SELECT 1 FROM song_catalog c WHERE c.title = l.song AND c.artist_name = l.artist AND c.duration = l.length)
), f AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY user_id, start_time, session_id, song_id, artist_id ORDER BY songplay_id) AS copy
  FROM loaded_plays
), d AS (
  SELECT CAST(t AS DATE) AS play_date, 1 AS expected, 0 AS loaded,
         CASE WHEN EXISTS (SELECT 1 FROM f WHERE user_id = u AND start_time = t AND session_id = s) THEN 0 ELSE 1 END AS missing,
         0 AS unexplained, 0 AS repeated FROM e
  UNION ALL
  SELECT CAST(start_time AS DATE), 0, 1, 0,
         CASE WHEN EXISTS (SELECT 1 FROM e WHERE user_id = u AND start_time = t AND session_id = s) THEN 0 ELSE 1 END,
         CASE WHEN copy > 1 THEN 1 ELSE 0 END FROM f
)
SELECT play_date, CAST(SUM(expected) AS BIGINT) AS expected, CAST(SUM(loaded) AS BIGINT) AS loaded,
       CAST(SUM(missing) AS BIGINT) AS missing, CAST(SUM(unexplained) AS BIGINT) AS unexplained,
       CAST(SUM(repeated) AS BIGINT) AS repeated
FROM d GROUP BY play_date
