-- Each unambiguous event time where a user's level differs from their previous one.
WITH per_ts AS (
    SELECT user_id, ts, min(level) AS level, count(DISTINCT level) AS levels
    FROM play_log WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY user_id, ts
),
clean AS (
    SELECT user_id, ts, level, lag(level) OVER (PARTITION BY user_id ORDER BY ts) AS prev
    FROM per_ts WHERE levels = 1
)
SELECT user_id, ts, prev AS from_level, level AS to_level FROM clean WHERE prev IS NOT NULL AND prev <> level
