-- Per UTC hour the most plays running at one moment, and the first millisecond with that many.
WITH spans AS (
    SELECT DISTINCT user_id, session_id, item_in_session, ts, length,
        ts + CAST(ceil(length * 1000) AS BIGINT) AS end_ms
    FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL AND length > 0
),
steps AS (
    SELECT ts AS ms, 1 AS step FROM spans
    UNION ALL SELECT end_ms, -1 FROM spans
    -- Full hours that a play runs over are moments to look at, too.
    UNION ALL SELECT unnest(range((ts // 3600000 + 1) * 3600000, end_ms, 3600000)), 0 FROM spans
),
running AS (
    SELECT ms, sum(sum(step)) OVER (ORDER BY ms) AS plays FROM steps GROUP BY ms
)
SELECT TIMESTAMP '1970-01-01' + to_hours(CAST(ms // 3600000 AS INTEGER)) AS start_time,
    CAST(max(plays) AS BIGINT) AS peak, arg_min(ms, (-plays, ms)) AS peak_ts
FROM running WHERE plays > 0 GROUP BY ms // 3600000
