WITH days AS (SELECT DISTINCT user_id, CAST(start_time AS DATE) AS d FROM loaded_plays),
dates AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS activity_date FROM days)
SELECT activity_date, count(DISTINCT user_id) AS listeners
FROM dates JOIN days ON d BETWEEN activity_date - 27 AND activity_date GROUP BY 1
