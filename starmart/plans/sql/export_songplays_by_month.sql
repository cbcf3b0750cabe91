-- Rows and key range of the fact table per calendar year and month.
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
       COUNT(*) AS rows, MIN(songplay_id) AS min_songplay_id, MAX(songplay_id) AS max_songplay_id
FROM loaded_plays GROUP BY 1, 2
