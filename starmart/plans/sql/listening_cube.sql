-- Plays and listeners for every subset of month, level and location.
SELECT month, level, location,
       GROUPING(month) = 1 AS all_months, GROUPING(level) = 1 AS all_levels, GROUPING(location) = 1 AS all_locations,
       COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners
FROM (SELECT strftime(start_time, '%Y-%m') AS month, level, location, user_id FROM loaded_plays)
GROUP BY CUBE (month, level, location)
