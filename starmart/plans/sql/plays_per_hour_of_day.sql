-- Plays, listeners and share of all plays per hour of day.
SELECT CAST(hour(start_time) AS INTEGER) AS hour, COUNT(*) AS plays,
       COUNT(DISTINCT user_id) AS listeners,
       COUNT(*) / (SELECT COUNT(*) FROM loaded_plays) AS share
FROM loaded_plays GROUP BY 1
