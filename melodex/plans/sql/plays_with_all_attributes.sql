-- One row per distinct play with the attributes of its hour, user, song and artist; the first row of a repeated key.
SELECT p.start_time, p.user_id, p.level, p.song_id, p.artist_id, p.session_id, p.location, p.user_agent,
    t.hour, t.day, t.week, t.month, t.year, t.weekday,
    u.first_name, u.last_name, u.gender, u.level AS current_level,
    s.title, s.year AS song_year, s.duration,
    a.name AS artist_name, a.location AS artist_location, a.latitude, a.longitude
FROM songplays p
LEFT JOIN time_dim t ON t.start_time = p.start_time
LEFT JOIN (
    SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY first_name, last_name, gender, level) = 1
) u ON u.user_id = p.user_id
LEFT JOIN (
    SELECT * FROM songs QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title, artist_id, year, duration) = 1
) s ON s.song_id = p.song_id
LEFT JOIN (
    SELECT * FROM artists QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY name, location, latitude, longitude) = 1
) a ON a.artist_id = p.artist_id
