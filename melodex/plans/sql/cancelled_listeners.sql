-- Users who confirmed a cancellation: first confirmation time, level then, activity strictly before.
WITH rows_ AS (SELECT * FROM play_log WHERE user_id IS NOT NULL AND ts IS NOT NULL),
first AS (
    SELECT user_id, min(ts) AS cancelled_at FROM rows_ WHERE page = 'Cancellation Confirmation' GROUP BY user_id
),
at_cancel AS (
    SELECT r.user_id, min(r.level) AS level FROM rows_ r JOIN first f ON r.user_id = f.user_id AND r.ts = f.cancelled_at
    GROUP BY r.user_id
),
before AS (
    SELECT r.user_id, count(*) FILTER (WHERE r.page = 'NextSong') AS plays_before,
        count(DISTINCT r.session_id) AS sessions_before
    FROM rows_ r JOIN first f ON r.user_id = f.user_id AND r.ts < f.cancelled_at
    GROUP BY r.user_id
)
SELECT f.user_id, f.cancelled_at, a.level, coalesce(b.plays_before, 0) AS plays_before,
    coalesce(b.sessions_before, 0) AS sessions_before
FROM first f LEFT JOIN at_cancel a ON a.user_id = f.user_id LEFT JOIN before b ON b.user_id = f.user_id
