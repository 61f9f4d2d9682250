-- Hours present in only one of the fact table and the time dimension.
SELECT coalesce(f.start_time, t.start_time) AS start_time,
    CASE WHEN t.start_time IS NULL THEN 'fact_only' ELSE 'time_only' END AS side
FROM (SELECT DISTINCT start_time FROM songplays) f
FULL OUTER JOIN (SELECT DISTINCT start_time FROM time_dim) t ON f.start_time = t.start_time
WHERE f.start_time IS NULL OR t.start_time IS NULL
