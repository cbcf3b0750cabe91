-- Key values held by more than one row in each star table.
SELECT 'songs' AS table_name, song_id AS key_value, COUNT(*) AS row_count
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
GROUP BY song_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'artists', artist_id, COUNT(*)
FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog)
GROUP BY artist_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'users', user_id, COUNT(*) FROM loaded_users GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'songplays', CAST(songplay_id AS VARCHAR), COUNT(*) FROM loaded_plays GROUP BY songplay_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%g'), COUNT(*) FROM loaded_time_keys
GROUP BY start_time HAVING COUNT(*) > 1
