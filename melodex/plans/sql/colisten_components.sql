-- Each artist's connected component (smallest artist_id reachable through shared sessions).
WITH RECURSIVE members AS (
    SELECT DISTINCT session_id, artist_id FROM songplays WHERE session_id IS NOT NULL AND artist_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.artist_id AS src, b.artist_id AS dst FROM members a JOIN members b ON a.session_id = b.session_id
),
reach(artist_id, other) AS (
    SELECT DISTINCT artist_id, artist_id FROM members
    UNION
    SELECT r.artist_id, l.dst FROM reach r JOIN links l ON r.other = l.src
)
SELECT artist_id, min(other) AS component FROM reach GROUP BY artist_id
