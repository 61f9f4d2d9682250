-- Per song: records, versions, top version and distinct full rows at the top version.
WITH rows_ AS (SELECT * FROM song_records WHERE song_id IS NOT NULL),
summary AS (
    SELECT song_id, count(*) AS records, count(DISTINCT num_songs) AS versions, max(num_songs) AS top_version
    FROM rows_ GROUP BY song_id
),
tops AS (
    SELECT d.song_id, count(*) AS top_rows
    FROM (SELECT DISTINCT * FROM rows_) d JOIN summary s ON d.song_id = s.song_id AND d.num_songs = s.top_version
    GROUP BY d.song_id
)
SELECT s.song_id, s.records, s.versions, s.top_version, coalesce(t.top_rows, 0) AS top_rows
FROM summary s LEFT JOIN tops t ON s.song_id = t.song_id
