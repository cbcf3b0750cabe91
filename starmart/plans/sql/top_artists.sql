-- The twenty most played artists with their smallest name.
WITH c AS (
  SELECT artist_id, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners,
         COUNT(DISTINCT song_id) AS songs
  FROM loaded_plays GROUP BY artist_id
), r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY plays DESC, artist_id ASC NULLS FIRST) AS rn FROM c
)
SELECT CAST(rn AS INTEGER) AS rank, artist_id,
       (SELECT MIN(artist_name) FROM song_catalog s WHERE s.artist_id = r.artist_id) AS name,
       plays, listeners, songs
FROM r WHERE rn <= 20
