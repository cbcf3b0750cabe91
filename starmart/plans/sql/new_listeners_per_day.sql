-- Users per date of their first play.
SELECT first_date, COUNT(*) AS new_listeners FROM (
  SELECT userId, CAST(make_timestamp(MIN(ts) * 1000) AS DATE) AS first_date
  FROM play_log WHERE page = 'NextSong' AND userId <> '' GROUP BY userId
) GROUP BY first_date
