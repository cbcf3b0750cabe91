-- Plays and listeners per ISO-8601 week.
SELECT CAST(isoyear(start_time) AS INTEGER) AS iso_year, CAST(week(start_time) AS INTEGER) AS iso_week,
       CAST(date_trunc('week', start_time) AS DATE) AS week_start,
       COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners
FROM loaded_plays GROUP BY 1, 2, 3
