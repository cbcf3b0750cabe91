-- Distinct requests of the log.
SELECT DISTINCT * FROM play_log
