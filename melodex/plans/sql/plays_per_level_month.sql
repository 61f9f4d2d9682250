-- Fact rows per month and subscription level.
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, level,
    count(*) AS plays
FROM songplays GROUP BY 1, 2, 3
