-- Ten most played artists, counted before names are attached.
SELECT a.artist_id, a.name, c.count_artist
FROM (SELECT artist_id, count(artist_id) AS count_artist FROM songplays GROUP BY artist_id) c
JOIN artists a ON c.artist_id = a.artist_id
ORDER BY c.count_artist DESC, a.artist_id, a.name
LIMIT 10
