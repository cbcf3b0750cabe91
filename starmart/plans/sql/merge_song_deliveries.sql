-- Versions of each delivered song over time.
WITH l AS (
  SELECT delivered_at, delivery_id, unnest(string_split(body, chr(10))) AS line,
         generate_subscripts(string_split(body, chr(10)), 1) AS n
  FROM song_deliveries
), p AS (
  SELECT *, CAST(line AS JSON) AS j FROM l WHERE NOT regexp_full_match(line, '\s*')
), r AS (
  SELECT delivered_at, delivery_id, n, json_extract_string(j, '$.song_id') AS song_id,
         json_extract_string(j, '$.title') AS title, json_extract_string(j, '$.artist_id') AS artist_id,
         CAST(CAST(NULLIF(json_extract_string(j, '$.year'), '') AS DECIMAL(38,6)) AS INTEGER) AS year,
         CAST(NULLIF(json_extract_string(j, '$.duration'), '') AS DOUBLE) AS duration
  FROM p
), counted AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (PARTITION BY song_id, delivered_at ORDER BY delivery_id DESC, n DESC) = 1
), marked AS (
  SELECT *, row_number() OVER w = 1
         OR title IS DISTINCT FROM lag(title) OVER w OR artist_id IS DISTINCT FROM lag(artist_id) OVER w
         OR year IS DISTINCT FROM lag(year) OVER w OR duration IS DISTINCT FROM lag(duration) OVER w AS starts
  FROM counted WINDOW w AS (PARTITION BY song_id ORDER BY delivered_at)
), numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY song_id ORDER BY delivered_at) AS period FROM marked
), periods AS (
  SELECT song_id, period, title, artist_id, year, duration, min(delivered_at) AS valid_from, count(*) AS deliveries
  FROM numbered GROUP BY ALL
)
SELECT song_id, title, artist_id, year, duration, valid_from,
       lead(valid_from) OVER (PARTITION BY song_id ORDER BY valid_from) AS valid_to, deliveries
FROM periods
