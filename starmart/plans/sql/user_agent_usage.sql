-- Plays and listeners per client string.
SELECT user_agent, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners
FROM loaded_plays GROUP BY user_agent
