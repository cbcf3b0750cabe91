-- Songs with at least half a percent of all plays (exact counts).
SELECT song, artist, CAST(COUNT(*) AS DOUBLE) AS plays FROM play_log WHERE page = 'NextSong'
GROUP BY song, artist
HAVING COUNT(*) >= 0.005 * (SELECT COUNT(*) FROM play_log WHERE page = 'NextSong')
