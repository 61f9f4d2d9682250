-- Per artist: distinct listeners and fact rows.
SELECT artist_id, count(DISTINCT user_id) AS listeners, count(*) AS plays
FROM songplays GROUP BY artist_id
