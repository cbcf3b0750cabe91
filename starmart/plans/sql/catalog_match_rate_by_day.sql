-- Daily share of plays with at least one exact catalogue match.
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS play_date, COUNT(*) AS plays,
       COUNT(CASE WHEN EXISTS (SELECT 1 FROM song_catalog s
                               WHERE s.title = e.song AND s.artist_name = e.artist
                                 AND s.duration = e.length) THEN 1 END) AS matched,
       COUNT(CASE WHEN EXISTS (SELECT 1 FROM song_catalog s
                               WHERE s.title = e.song AND s.artist_name = e.artist
                                 AND s.duration = e.length) THEN 1 END) / COUNT(*) AS match_rate
FROM play_log e WHERE page = 'NextSong' GROUP BY 1
