-- Artist ids whose records carry several names or locations (NULL and empty location count).
WITH summary AS (
    SELECT artist_id, count(DISTINCT artist_name) AS names,
        count(DISTINCT artist_location) + max(CASE WHEN artist_location IS NULL THEN 1 ELSE 0 END) AS locations,
        count(*) AS records
    FROM song_records WHERE artist_id IS NOT NULL GROUP BY artist_id
)
SELECT artist_id, names, CAST(locations AS BIGINT) AS locations, records FROM summary WHERE names >= 2 OR locations >= 2
