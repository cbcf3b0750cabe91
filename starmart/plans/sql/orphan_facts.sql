-- Fact rows whose user, song, artist or time has no dimension row.
SELECT * FROM (
  SELECT f.songplay_id,
         f.user_id IS NULL OR f.user_id NOT IN (SELECT user_id FROM loaded_users WHERE user_id IS NOT NULL) AS missing_user,
         f.song_id IS NULL OR f.song_id NOT IN (SELECT song_id FROM song_catalog WHERE song_id IS NOT NULL) AS missing_song,
         f.artist_id IS NULL OR f.artist_id NOT IN (SELECT artist_id FROM song_catalog WHERE artist_id IS NOT NULL) AS missing_artist,
         f.start_time IS NULL OR f.start_time NOT IN (SELECT start_time FROM loaded_time_keys WHERE start_time IS NOT NULL) AS missing_time
  FROM loaded_plays f
) WHERE missing_user OR missing_song OR missing_artist OR missing_time
