-- Weekend plays by women of songs from 2000 or later whose artist has a known latitude.
SELECT * FROM loaded_plays p
WHERE DAYOFWEEK(start_time) IN (0, 6)
  AND start_time IN (SELECT start_time FROM loaded_time_keys)
  AND user_id IN (SELECT user_id FROM loaded_users WHERE gender = 'F')
  AND song_id IN (SELECT song_id FROM song_catalog WHERE year >= 2000)
  AND artist_id IN (SELECT artist_id FROM song_catalog WHERE artist_latitude IS NOT NULL)
