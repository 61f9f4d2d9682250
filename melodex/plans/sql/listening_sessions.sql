-- Per session (repeated rows once): user, events, plays, distinct songs and time range.
WITH rows_ AS (SELECT DISTINCT * FROM play_log WHERE session_id IS NOT NULL)
SELECT session_id, max(user_id) AS user_id, count(*) AS events,
    count(*) FILTER (WHERE page = 'NextSong') AS plays,
    count(DISTINCT CASE WHEN page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
        THEN struct_pack(a := artist, s := song) END) AS songs,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM rows_ GROUP BY session_id
