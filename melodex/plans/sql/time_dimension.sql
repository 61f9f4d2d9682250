-- Time dimension: distinct floored play hours with calendar parts (ISO week, Sunday-0 weekday).
WITH hours AS (
    SELECT DISTINCT TIMESTAMP '1970-01-01 00:00:00' + to_hours((p.ts - (((p.ts % 3600000) + 3600000) % 3600000)) // 3600000) AS start_time
    FROM play_log p WHERE page = 'NextSong' AND ts IS NOT NULL
)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
    CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
    CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM hours
