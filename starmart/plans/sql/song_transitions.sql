-- Counts of consecutive play pairs within sessions.
WITH p AS (
  SELECT sessionId, song, artist,
         LAG(song) OVER w AS from_song, LAG(artist) OVER w AS from_artist, ROW_NUMBER() OVER w AS rn
  FROM (SELECT DISTINCT * FROM play_log WHERE page = 'NextSong')
  WINDOW w AS (PARTITION BY sessionId ORDER BY itemInSession NULLS FIRST, ts NULLS FIRST,
               song NULLS FIRST, artist NULLS FIRST)
)
SELECT from_song, from_artist, song AS to_song, artist AS to_artist, COUNT(*) AS transitions,
       COUNT(DISTINCT sessionId) AS sessions
FROM p WHERE rn > 1 GROUP BY 1, 2, 3, 4
