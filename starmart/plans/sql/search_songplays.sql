-- User 7's plays with one title, artist name and first name per key.
SELECT f.songplay_id, f.start_time, f.level, f.session_id,
       (SELECT MIN(title) FROM song_catalog s WHERE s.song_id = f.song_id) AS title,
       (SELECT MIN(artist_name) FROM song_catalog s WHERE s.artist_id = f.artist_id) AS artist_name,
       (SELECT MIN(first_name) FROM loaded_users u WHERE u.user_id = f.user_id) AS first_name
FROM loaded_plays f
WHERE f.user_id = '7'
