-- Songplays fact rows (floor hours): distinct plays matched to song records, dense ids in column order.
WITH plays AS (
    SELECT * FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL
),
songs AS (
    SELECT * FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL
),
tuples AS (
    SELECT DISTINCT
        TIMESTAMP '1970-01-01 00:00:00' + to_hours((p.ts - (((p.ts % 3600000) + 3600000) % 3600000)) // 3600000) AS start_time,
        p.user_id, p.level, s.song_id, s.artist_id, p.session_id, p.location, p.user_agent
    FROM plays p
    JOIN songs s ON p.artist = s.artist_name AND p.song = s.title AND p.length = s.duration
)
SELECT
    CAST(row_number() OVER (ORDER BY start_time NULLS LAST, user_id NULLS LAST, level NULLS LAST,
        song_id NULLS LAST, artist_id NULLS LAST, session_id NULLS LAST, location NULLS LAST,
        user_agent NULLS LAST) - 1 AS BIGINT) AS songplay_id,
    start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM tuples
