WITH RECURSIVE heard AS (SELECT DISTINCT session_id, artist_id FROM loaded_plays WHERE session_id IS NOT NULL),
links AS (
  SELECT a.artist_id AS a, b.artist_id AS b FROM heard a JOIN heard b USING (session_id)
  WHERE a.artist_id <> b.artist_id GROUP BY ALL HAVING count(*) >= 3
),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
lowest AS (SELECT a AS artist_id, min(b) AS component FROM reach GROUP BY a)
SELECT artist_id, component, count(*) OVER (PARTITION BY component) AS size FROM lowest
