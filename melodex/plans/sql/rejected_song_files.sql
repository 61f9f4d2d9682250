-- Raw song files the strict load rejects, with the reason and the first failing column.
WITH docs AS (
    SELECT path, body FROM song_files WHERE NOT regexp_full_match(body, '\s*')
),
objects AS (
    SELECT * FROM docs WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
raw AS (
    SELECT path, body,
        json_type(body, '$."num_songs"') AS t0, json_extract_string(body, '$."num_songs"') AS s0,
        json_type(body, '$."artist_id"') AS t1, json_extract_string(body, '$."artist_id"') AS s1,
        json_type(body, '$."artist_latitude"') AS t2, json_extract_string(body, '$."artist_latitude"') AS s2,
        json_type(body, '$."artist_longitude"') AS t3, json_extract_string(body, '$."artist_longitude"') AS s3,
        json_type(body, '$."artist_location"') AS t4, json_extract_string(body, '$."artist_location"') AS s4,
        json_type(body, '$."artist_name"') AS t5, json_extract_string(body, '$."artist_name"') AS s5,
        json_type(body, '$."song_id"') AS t6, json_extract_string(body, '$."song_id"') AS s6,
        json_type(body, '$."title"') AS t7, json_extract_string(body, '$."title"') AS s7,
        json_type(body, '$."duration"') AS t8, json_extract_string(body, '$."duration"') AS s8,
        json_type(body, '$."year"') AS t9, json_extract_string(body, '$."year"') AS s9
    FROM objects
),
converted AS (
    SELECT path, body,
        CASE WHEN (t0 IS NOT NULL AND t0 <> 'NULL') AND NOT (t0 = 'VARCHAR' AND s0 = '') AND (t0 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s0 AS DECIMAL(38,18)) IS NOT NULL AND TRY_CAST(s0 AS DECIMAL(38,18)) = floor(TRY_CAST(s0 AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(s0 AS DECIMAL(38,18)) AS BIGINT) IS NOT NULL) THEN CAST(TRY_CAST(s0 AS DECIMAL(38,18)) AS BIGINT) END AS num_songs,
        CASE WHEN (t1 IS NOT NULL AND t1 <> 'NULL') AND t1 NOT IN ('OBJECT', 'ARRAY') THEN s1 END AS artist_id,
        CASE WHEN (t2 IS NOT NULL AND t2 <> 'NULL') AND NOT (t2 = 'VARCHAR' AND s2 = '') AND (t2 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(TRY_CAST(s2 AS DECIMAL(38,34)) AS DECIMAL(9,5)) IS NOT NULL) THEN TRY_CAST(TRY_CAST(s2 AS DECIMAL(38,34)) AS DECIMAL(9,5)) END AS artist_latitude,
        CASE WHEN (t3 IS NOT NULL AND t3 <> 'NULL') AND NOT (t3 = 'VARCHAR' AND s3 = '') AND (t3 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(TRY_CAST(s3 AS DECIMAL(38,34)) AS DECIMAL(9,5)) IS NOT NULL) THEN TRY_CAST(TRY_CAST(s3 AS DECIMAL(38,34)) AS DECIMAL(9,5)) END AS artist_longitude,
        CASE WHEN (t4 IS NOT NULL AND t4 <> 'NULL') AND t4 NOT IN ('OBJECT', 'ARRAY') THEN s4 END AS artist_location,
        CASE WHEN (t5 IS NOT NULL AND t5 <> 'NULL') AND t5 NOT IN ('OBJECT', 'ARRAY') THEN s5 END AS artist_name,
        CASE WHEN (t6 IS NOT NULL AND t6 <> 'NULL') AND t6 NOT IN ('OBJECT', 'ARRAY') THEN s6 END AS song_id,
        CASE WHEN (t7 IS NOT NULL AND t7 <> 'NULL') AND t7 NOT IN ('OBJECT', 'ARRAY') THEN s7 END AS title,
        CASE WHEN (t8 IS NOT NULL AND t8 <> 'NULL') AND NOT (t8 = 'VARCHAR' AND s8 = '') AND (t8 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(TRY_CAST(s8 AS DECIMAL(38,34)) AS DECIMAL(9,5)) IS NOT NULL) THEN TRY_CAST(TRY_CAST(s8 AS DECIMAL(38,34)) AS DECIMAL(9,5)) END AS duration,
        CASE WHEN (t9 IS NOT NULL AND t9 <> 'NULL') AND NOT (t9 = 'VARCHAR' AND s9 = '') AND (t9 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s9 AS DECIMAL(38,18)) IS NOT NULL AND TRY_CAST(s9 AS DECIMAL(38,18)) = floor(TRY_CAST(s9 AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(s9 AS DECIMAL(38,18)) AS INTEGER) IS NOT NULL) THEN CAST(TRY_CAST(s9 AS DECIMAL(38,18)) AS INTEGER) END AS year,
        CASE WHEN ((t0 IS NOT NULL AND t0 <> 'NULL') AND NOT (t0 = 'VARCHAR' AND s0 = '') AND NOT (t0 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s0 AS DECIMAL(38,18)) IS NOT NULL AND TRY_CAST(s0 AS DECIMAL(38,18)) = floor(TRY_CAST(s0 AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(s0 AS DECIMAL(38,18)) AS BIGINT) IS NOT NULL)) THEN 'num_songs' WHEN ((t1 IS NOT NULL AND t1 <> 'NULL') AND t1 IN ('OBJECT', 'ARRAY')) THEN 'artist_id' WHEN ((t2 IS NOT NULL AND t2 <> 'NULL') AND NOT (t2 = 'VARCHAR' AND s2 = '') AND NOT (t2 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(TRY_CAST(s2 AS DECIMAL(38,34)) AS DECIMAL(9,5)) IS NOT NULL)) THEN 'artist_latitude' WHEN ((t3 IS NOT NULL AND t3 <> 'NULL') AND NOT (t3 = 'VARCHAR' AND s3 = '') AND NOT (t3 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(TRY_CAST(s3 AS DECIMAL(38,34)) AS DECIMAL(9,5)) IS NOT NULL)) THEN 'artist_longitude' WHEN ((t4 IS NOT NULL AND t4 <> 'NULL') AND t4 IN ('OBJECT', 'ARRAY')) THEN 'artist_location' WHEN ((t5 IS NOT NULL AND t5 <> 'NULL') AND t5 IN ('OBJECT', 'ARRAY')) THEN 'artist_name' WHEN ((t6 IS NOT NULL AND t6 <> 'NULL') AND t6 IN ('OBJECT', 'ARRAY')) THEN 'song_id' WHEN ((t7 IS NOT NULL AND t7 <> 'NULL') AND t7 IN ('OBJECT', 'ARRAY')) THEN 'title' WHEN ((t8 IS NOT NULL AND t8 <> 'NULL') AND NOT (t8 = 'VARCHAR' AND s8 = '') AND NOT (t8 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(TRY_CAST(s8 AS DECIMAL(38,34)) AS DECIMAL(9,5)) IS NOT NULL)) THEN 'duration' WHEN ((t9 IS NOT NULL AND t9 <> 'NULL') AND NOT (t9 = 'VARCHAR' AND s9 = '') AND NOT (t9 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s9 AS DECIMAL(38,18)) IS NOT NULL AND TRY_CAST(s9 AS DECIMAL(38,18)) = floor(TRY_CAST(s9 AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(s9 AS DECIMAL(38,18)) AS INTEGER) IS NOT NULL)) THEN 'year' END AS bad_column
    FROM raw
)
SELECT path, 'malformed' AS reason, CAST(NULL AS VARCHAR) AS bad_column FROM docs
WHERE NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
UNION ALL
SELECT path, 'bad_value', bad_column FROM converted WHERE bad_column IS NOT NULL
