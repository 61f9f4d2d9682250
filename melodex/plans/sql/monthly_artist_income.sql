-- One unit per paying user and month, divided equally among the artists of the user's paid plays.
WITH parts AS (
    SELECT year(start_time) AS year, month(start_time) AS month, user_id, artist_id,
        1.0::DOUBLE / count(*) OVER (PARTITION BY year(start_time), month(start_time), user_id) AS part
    FROM songplays WHERE level = 'paid'
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, artist_id,
    count(DISTINCT user_id) AS listeners, sum(part) AS payout
FROM parts GROUP BY ALL
