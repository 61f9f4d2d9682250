-- How often each song follows another within a session, and its share of all songs that follow.
WITH plays AS (
    SELECT DISTINCT session_id, item_in_session, artist, song
    FROM play_log
    WHERE page = 'NextSong' AND session_id IS NOT NULL AND item_in_session IS NOT NULL
        AND artist IS NOT NULL AND song IS NOT NULL
),
items AS (
    SELECT * FROM plays QUALIFY count(*) OVER (PARTITION BY session_id, item_in_session) = 1
),
steps AS (
    SELECT artist, song,
        lead(artist) OVER in_session AS next_artist, lead(song) OVER in_session AS next_song
    FROM items
    WINDOW in_session AS (PARTITION BY session_id ORDER BY item_in_session)
),
counts AS (
    SELECT artist, song, next_artist, next_song, count(*) AS times
    FROM steps WHERE next_song IS NOT NULL GROUP BY ALL
)
SELECT *, times / sum(times) OVER (PARTITION BY artist, song) AS share FROM counts
