-- Distinct listeners and fact rows per UTC calendar day.
SELECT CAST(start_time AS DATE) AS day, count(DISTINCT user_id) AS listeners, count(*) AS plays
FROM songplays GROUP BY 1
