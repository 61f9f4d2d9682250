-- Per artist and ISO week (Monday): listeners, and those who play the artist again the next week.
WITH active AS (
    SELECT DISTINCT artist_id, user_id,
        CAST(start_time AS DATE) - CAST(isodow(start_time) - 1 AS INTEGER) AS week_start
    FROM songplays
)
SELECT a.artist_id, a.week_start, count(*) AS listeners, count(n.user_id) AS retained
FROM active a
LEFT JOIN active n ON n.artist_id = a.artist_id AND n.user_id = a.user_id AND n.week_start = a.week_start + 7
GROUP BY a.artist_id, a.week_start
