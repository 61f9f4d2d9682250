-- Artists dimension: distinct artist columns of the newest record of each song.
WITH complete AS (
    SELECT * FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL AND num_songs IS NOT NULL
),
latest AS (
    SELECT song_id, max(num_songs) AS max_num FROM complete GROUP BY song_id
)
SELECT DISTINCT c.artist_id, c.artist_name AS name, c.artist_location AS location,
    c.artist_latitude AS latitude, c.artist_longitude AS longitude
FROM complete c JOIN latest l ON c.song_id = l.song_id AND c.num_songs = l.max_num
