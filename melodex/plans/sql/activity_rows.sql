-- All activity rows as they were logged.
SELECT * FROM play_log
