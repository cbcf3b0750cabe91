-- The activity log with the declared staging types.
SELECT artist, auth, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName,
       length, level, location, method, page, CAST(registration AS BIGINT) AS registration,
       CAST(sessionId AS INTEGER) AS sessionId, song, CAST(status AS INTEGER) AS status,
       make_timestamp(ts * 1000) AS ts, userAgent, CAST(NULLIF(userId, '') AS INTEGER) AS userId
FROM play_log
