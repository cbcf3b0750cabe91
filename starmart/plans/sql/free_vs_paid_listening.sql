-- Plays, listeners and plays per listener per day and level.
SELECT CAST(start_time AS DATE) AS activity_date, level, COUNT(*) AS plays,
       COUNT(DISTINCT user_id) AS listeners,
       COUNT(*) / COUNT(DISTINCT user_id) AS plays_per_listener
FROM loaded_plays GROUP BY 1, 2
