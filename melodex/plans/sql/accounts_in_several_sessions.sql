-- Users with two or more sessions playing at one moment; moments are hundred-thousandths of a second.
WITH plays AS (
    SELECT DISTINCT user_id, session_id, ts * 100 AS starts, ts * 100 + CAST(length * 100000 AS BIGINT) AS ends
    FROM play_log
    WHERE page = 'NextSong' AND user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL AND length > 0
),
moments AS (
    SELECT user_id, starts AS moment FROM plays UNION SELECT user_id, ends FROM plays
),
stretches AS (
    SELECT user_id, moment, lead(moment) OVER (PARTITION BY user_id ORDER BY moment) AS until FROM moments
),
shared AS (
    SELECT s.user_id, s.moment, s.until, count(DISTINCT p.session_id) AS sessions
    FROM stretches s JOIN plays p ON p.user_id = s.user_id AND p.starts <= s.moment AND p.ends > s.moment
    GROUP BY s.user_id, s.moment, s.until
    HAVING count(DISTINCT p.session_id) >= 2
)
SELECT user_id, CAST(min(moment) // 100 AS BIGINT) AS first_ts,
    CAST(CAST(sum(until - moment) AS DECIMAL(18, 0)) * 0.00001 AS DECIMAL(18, 5)) AS shared_seconds,
    max(sessions) AS max_sessions
FROM shared GROUP BY user_id
