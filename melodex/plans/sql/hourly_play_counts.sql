-- All plays with an event time per floored UTC hour, repeats and unmatched plays included.
SELECT TIMESTAMP '1970-01-01 00:00:00' + to_hours((ts - (((ts % 3600000) + 3600000) % 3600000)) // 3600000) AS start_time, count(*) AS plays
FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY 1
