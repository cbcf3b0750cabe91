-- Artists whose records disagree on name, location or coordinates.
SELECT artist_id,
       COUNT(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) AS variants,
       COUNT(*) AS records
FROM song_catalog GROUP BY artist_id
HAVING COUNT(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude)) > 1
