WITH lines AS (
  SELECT delivery_id, delivered_at, unnest(string_split(body, chr(10))) AS line,
         generate_subscripts(string_split(body, chr(10)), 1) AS line_no
  FROM song_deliveries
), records AS (
  SELECT delivery_id, delivered_at, line_no, line ->> '$.song_id' AS song_id, line ->> '$.title' AS title,
         line ->> '$.artist_name' AS artist_name, TRY_CAST(line ->> '$.duration' AS DOUBLE) AS duration,
         CAST(TRY_CAST(line ->> '$.year' AS DOUBLE) AS INT) AS year
  FROM lines WHERE trim(line) <> ''
), plays AS (
  SELECT row_number() OVER () AS play, nullif(userId, '') AS user_id, CAST(epoch_ms(ts) AS TIMESTAMP) AS start_time,
         sessionId AS session_id, song, artist, length
  FROM play_log WHERE page = 'NextSong'
), matched AS (
  SELECT DISTINCT p.play, p.user_id, p.start_time, p.session_id, r.song_id
  FROM plays p JOIN records r ON r.title = p.song AND r.artist_name = p.artist AND r.duration = p.length
), valid AS (
  SELECT m.play, m.song_id, arg_max(struct_pack(title := r.title, year := r.year, duration := r.duration, delivered_at := r.delivered_at),
         struct_pack(t := r.delivered_at, d := r.delivery_id, l := r.line_no)) AS v
  FROM matched m JOIN records r ON r.song_id = m.song_id AND r.delivered_at <= m.start_time GROUP BY ALL
)
SELECT m.user_id, m.start_time, m.session_id, m.song_id, v.title, v.year, v.duration, v.delivered_at
FROM matched m LEFT JOIN valid USING (play, song_id)
