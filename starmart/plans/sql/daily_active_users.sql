-- Listeners, plays and paying listeners per UTC day.
SELECT CAST(start_time AS DATE) AS activity_date, COUNT(DISTINCT user_id) AS active_users,
       COUNT(*) AS plays, COUNT(DISTINCT CASE WHEN level = 'paid' THEN user_id END) AS paid_users
FROM loaded_plays GROUP BY 1
