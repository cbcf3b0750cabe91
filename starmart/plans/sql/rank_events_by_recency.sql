-- Each known user's requests numbered from newest to oldest.
SELECT userId AS user_id, make_timestamp(ts * 1000) AS ts, sessionId AS session_id,
       itemInSession AS item_in_session, page,
       CAST(ROW_NUMBER() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST, sessionId DESC NULLS LAST,
                               itemInSession DESC NULLS LAST, page DESC NULLS LAST) AS INTEGER) AS recency_rank
FROM play_log WHERE userId <> ''
