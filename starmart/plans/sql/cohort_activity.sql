-- Active users and plays per registration cohort and activity month.
WITH cohorts AS (
  SELECT userId, strftime(make_timestamp(CAST(MIN(registration) AS BIGINT) * 1000), '%Y-%m') AS cohort
  FROM play_log WHERE userId <> '' AND registration IS NOT NULL GROUP BY userId
), sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT c.cohort, strftime(make_timestamp(p.ts * 1000), '%Y-%m') AS activity_month,
       COUNT(DISTINCT p.userId) AS active_users, COUNT(*) AS plays, MIN(s.cohort_size) AS cohort_size
FROM play_log p JOIN cohorts c USING (userId) JOIN sizes s ON s.cohort = c.cohort
WHERE p.page = 'NextSong'
GROUP BY 1, 2
