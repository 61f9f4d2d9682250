-- Users dimension: distinct attributes at each user's latest play, ties kept.
WITH plays AS (
    SELECT * FROM play_log WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL
),
latest AS (
    SELECT user_id, max(ts) AS max_ts FROM plays GROUP BY user_id
)
SELECT DISTINCT p.user_id, p.first_name, p.last_name, p.gender, p.level
FROM plays p JOIN latest l ON p.user_id = l.user_id AND p.ts = l.max_ts
