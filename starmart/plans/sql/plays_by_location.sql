-- Plays, listeners and share per user location.
SELECT location, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners,
       COUNT(*) / (SELECT COUNT(*) FROM loaded_plays) AS share
FROM loaded_plays GROUP BY location
