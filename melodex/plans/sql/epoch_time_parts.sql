-- Each distinct event time with its floored hour, shifted hour and calendar parts.
WITH t AS (
    SELECT ts, TIMESTAMP '1970-01-01 00:00:00' + to_hours((ts - (((ts % 3600000) + 3600000) % 3600000)) // 3600000) AS start_time FROM (SELECT DISTINCT ts FROM play_log WHERE ts IS NOT NULL)
)
SELECT ts, start_time,
    CAST(date_trunc('month', start_time) AS TIMESTAMP) + INTERVAL 1 MONTH + to_days(CAST(day(start_time) AS INTEGER))
        + to_hours(CAST(hour(start_time) AS INTEGER)) AS shifted_time,
    CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
    CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
    CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM t
