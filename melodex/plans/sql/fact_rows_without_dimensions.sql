-- Fact rows whose song or artist has no dimension row.
SELECT sp.songplay_id, sp.song_id, sp.artist_id,
    CASE WHEN s.song_id IS NULL AND a.artist_id IS NULL THEN 'both'
         WHEN s.song_id IS NULL THEN 'song' ELSE 'artist' END AS missing
FROM songplays sp
LEFT JOIN (SELECT DISTINCT song_id FROM songs) s ON sp.song_id = s.song_id
LEFT JOIN (SELECT DISTINCT artist_id FROM artists) a ON sp.artist_id = a.artist_id
WHERE s.song_id IS NULL OR a.artist_id IS NULL
