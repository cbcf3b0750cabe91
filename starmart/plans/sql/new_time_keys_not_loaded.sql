-- Distinct request times NOT IN the time table, with three-valued logic.
SELECT DISTINCT make_timestamp(ts * 1000) AS start_time
FROM play_log
WHERE make_timestamp(ts * 1000) NOT IN (SELECT start_time FROM loaded_time_keys)
   OR NOT EXISTS (SELECT 1 FROM loaded_time_keys)
