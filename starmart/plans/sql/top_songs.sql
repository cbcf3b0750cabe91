-- The twenty most played songs with their smallest title.
WITH c AS (
  SELECT song_id, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners
  FROM loaded_plays GROUP BY song_id
), r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY plays DESC, song_id ASC NULLS FIRST) AS rn FROM c
)
SELECT CAST(rn AS INTEGER) AS rank, song_id,
       (SELECT MIN(title) FROM song_catalog s WHERE s.song_id = r.song_id) AS title,
       plays, listeners
FROM r WHERE rn <= 20
