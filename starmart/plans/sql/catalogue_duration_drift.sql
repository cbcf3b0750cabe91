-- Songs with plays that are further than rounding from every catalogue duration.
WITH p AS (
  SELECT song, artist,
         (SELECT MIN(ABS(l.length - c.duration)) FROM song_catalog c
          WHERE c.title = l.song AND c.artist_name = l.artist) AS drift
  FROM play_log l WHERE page = 'NextSong' AND length IS NOT NULL
)
SELECT song, artist, COUNT(*) AS plays, COUNT(*) FILTER (drift > 0.000005) AS drifted_plays, MAX(drift) AS max_drift
FROM p WHERE drift IS NOT NULL GROUP BY song, artist HAVING MAX(drift) > 0.000005
