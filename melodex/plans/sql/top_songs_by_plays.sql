-- Ten most played songs, counted before titles are attached.
SELECT s.song_id, s.title, c.count_song
FROM (SELECT song_id, count(song_id) AS count_song FROM songplays GROUP BY song_id) c
JOIN songs s ON c.song_id = s.song_id
ORDER BY c.count_song DESC, s.song_id, s.title
LIMIT 10
