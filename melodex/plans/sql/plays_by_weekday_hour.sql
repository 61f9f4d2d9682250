-- Fact rows per (weekday Sunday 0, hour of day).
SELECT t.weekday, t.hour, count(*) AS plays
FROM songplays sp JOIN time_dim t ON sp.start_time = t.start_time
GROUP BY t.weekday, t.hour
