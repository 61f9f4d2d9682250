-- Rows each star table holds after two appending fills over the same staging rows.
SELECT 'songplays' AS table_name, 2 * count(*) AS row_count FROM songplays
UNION ALL SELECT 'users', 2 * count(*) FROM users
UNION ALL SELECT 'songs', 2 * count(*) FROM songs
UNION ALL SELECT 'artists', 2 * count(*) FROM artists
UNION ALL SELECT 'time', 2 * count(*) FROM time_dim
