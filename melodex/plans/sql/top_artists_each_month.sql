-- Per calendar month, artists with rank (1, 1, 3 ...) at most 10 by play count.
WITH counts AS (
    SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
        artist_id, count(*) AS plays
    FROM songplays GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY plays DESC) AS INTEGER) AS place FROM counts
)
SELECT year, month, artist_id, plays, place FROM ranked WHERE place <= 10
