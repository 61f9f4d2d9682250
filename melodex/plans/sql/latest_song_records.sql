-- Song records at their song's largest num_songs, ties and repeats kept.
WITH complete AS (
    SELECT * FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL AND num_songs IS NOT NULL
),
latest AS (
    SELECT song_id, max(num_songs) AS max_num FROM complete GROUP BY song_id
)
SELECT c.* FROM complete c JOIN latest l ON c.song_id = l.song_id AND c.num_songs = l.max_num
