-- NULL counts of the required columns of the five star tables.
SELECT 'songplays' AS table_name, c.column_name, c.null_count FROM (
    SELECT 'songplay_id' AS column_name, count(*) FILTER (WHERE songplay_id IS NULL) AS null_count FROM songplays
    UNION ALL SELECT 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM songplays
    UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM songplays
    UNION ALL SELECT 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM songplays
    UNION ALL SELECT 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM songplays
    UNION ALL SELECT 'session_id', count(*) FILTER (WHERE session_id IS NULL) FROM songplays
) c
UNION ALL SELECT 'users', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM users
UNION ALL SELECT 'songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM songs
UNION ALL SELECT 'songs', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM songs
UNION ALL SELECT 'artists', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM artists
UNION ALL SELECT 'time', 'start_time', count(*) FILTER (WHERE start_time IS NULL) FROM time_dim
