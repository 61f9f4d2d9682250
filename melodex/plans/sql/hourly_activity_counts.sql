-- Fact rows per hour of April 2025, oldest hour first.
SELECT sp.start_time, count(sp.start_time) AS count_tm
FROM songplays sp JOIN time_dim t ON sp.start_time = t.start_time
WHERE t.year = 2025 AND t.month = 4
GROUP BY sp.start_time
ORDER BY sp.start_time
