-- Declared key values held by two or more rows of a star table.
SELECT 'songplays' AS table_name, CAST(songplay_id AS VARCHAR) AS key_value, count(*) AS holders
FROM songplays GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'users', CAST(user_id AS VARCHAR), count(*) FROM users GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'songs', song_id, count(*) FROM songs GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'artists', artist_id, count(*) FROM artists GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), count(*) FROM time_dim GROUP BY 2 HAVING count(*) > 1
