-- Songs a user played at least twice on one day.
SELECT userId AS user_id, CAST(make_timestamp(ts * 1000) AS DATE) AS play_date, song, artist,
       COUNT(*) AS plays
FROM (SELECT DISTINCT * FROM play_log WHERE page = 'NextSong' AND userId <> '')
GROUP BY 1, 2, 3, 4 HAVING COUNT(*) >= 2
