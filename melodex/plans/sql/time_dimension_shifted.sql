-- Time dimension over the legacy shifted start times.
WITH floored AS (
    SELECT DISTINCT TIMESTAMP '1970-01-01 00:00:00' + to_hours((p.ts - (((p.ts % 3600000) + 3600000) % 3600000)) // 3600000) AS h FROM play_log p WHERE page = 'NextSong' AND ts IS NOT NULL
),
hours AS (
    SELECT DISTINCT CAST(date_trunc('month', h) AS TIMESTAMP) + INTERVAL 1 MONTH
        + to_days(CAST(day(h) AS INTEGER)) + to_hours(CAST(hour(h) AS INTEGER)) AS start_time
    FROM floored
)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
    CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
    CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM hours
