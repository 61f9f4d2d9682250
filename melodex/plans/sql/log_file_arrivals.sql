-- Per log file: lines, accepted rows, rows whose UTC event day precedes the file's day, worst lag.
WITH docs AS (
    SELECT file, line_no, line FROM log_lines WHERE NOT regexp_full_match(line, '\s*')
),
objects AS (
    SELECT * FROM docs WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
raw AS (
    SELECT file, line_no, line,
        json_type(line, '$."artist"') AS t0, json_extract_string(line, '$."artist"') AS s0,
        json_type(line, '$."auth"') AS t1, json_extract_string(line, '$."auth"') AS s1,
        json_type(line, '$."firstName"') AS t2, json_extract_string(line, '$."firstName"') AS s2,
        json_type(line, '$."gender"') AS t3, json_extract_string(line, '$."gender"') AS s3,
        json_type(line, '$."itemInSession"') AS t4, json_extract_string(line, '$."itemInSession"') AS s4,
        json_type(line, '$."lastName"') AS t5, json_extract_string(line, '$."lastName"') AS s5,
        json_type(line, '$."length"') AS t6, json_extract_string(line, '$."length"') AS s6,
        json_type(line, '$."level"') AS t7, json_extract_string(line, '$."level"') AS s7,
        json_type(line, '$."location"') AS t8, json_extract_string(line, '$."location"') AS s8,
        json_type(line, '$."method"') AS t9, json_extract_string(line, '$."method"') AS s9,
        json_type(line, '$."page"') AS t10, json_extract_string(line, '$."page"') AS s10,
        json_type(line, '$."registration"') AS t11, json_extract_string(line, '$."registration"') AS s11,
        json_type(line, '$."sessionId"') AS t12, json_extract_string(line, '$."sessionId"') AS s12,
        json_type(line, '$."song"') AS t13, json_extract_string(line, '$."song"') AS s13,
        json_type(line, '$."status"') AS t14, json_extract_string(line, '$."status"') AS s14,
        json_type(line, '$."ts"') AS t15, json_extract_string(line, '$."ts"') AS s15,
        json_type(line, '$."userAgent"') AS t16, json_extract_string(line, '$."userAgent"') AS s16,
        json_type(line, '$."userId"') AS t17, json_extract_string(line, '$."userId"') AS s17
    FROM objects
),
converted AS (
    SELECT file, line_no, line,
        CASE WHEN (t0 IS NOT NULL AND t0 <> 'NULL') AND t0 NOT IN ('OBJECT', 'ARRAY') THEN s0 END AS artist,
        CASE WHEN (t1 IS NOT NULL AND t1 <> 'NULL') AND t1 NOT IN ('OBJECT', 'ARRAY') THEN s1 END AS auth,
        CASE WHEN (t2 IS NOT NULL AND t2 <> 'NULL') AND t2 NOT IN ('OBJECT', 'ARRAY') THEN s2 END AS first_name,
        CASE WHEN (t3 IS NOT NULL AND t3 <> 'NULL') AND t3 NOT IN ('OBJECT', 'ARRAY') THEN s3 END AS gender,
        CASE WHEN (t4 IS NOT NULL AND t4 <> 'NULL') AND NOT (t4 = 'VARCHAR' AND s4 = '') AND (t4 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s4 AS DECIMAL(38,18)) IS NOT NULL AND TRY_CAST(s4 AS DECIMAL(38,18)) = floor(TRY_CAST(s4 AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(s4 AS DECIMAL(38,18)) AS INTEGER) IS NOT NULL) THEN CAST(TRY_CAST(s4 AS DECIMAL(38,18)) AS INTEGER) END AS item_in_session,
        CASE WHEN (t5 IS NOT NULL AND t5 <> 'NULL') AND t5 NOT IN ('OBJECT', 'ARRAY') THEN s5 END AS last_name,
        CASE WHEN (t6 IS NOT NULL AND t6 <> 'NULL') AND NOT (t6 = 'VARCHAR' AND s6 = '') AND (t6 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(TRY_CAST(s6 AS DECIMAL(38,34)) AS DECIMAL(9,5)) IS NOT NULL) THEN TRY_CAST(TRY_CAST(s6 AS DECIMAL(38,34)) AS DECIMAL(9,5)) END AS length,
        CASE WHEN (t7 IS NOT NULL AND t7 <> 'NULL') AND t7 NOT IN ('OBJECT', 'ARRAY') THEN s7 END AS level,
        CASE WHEN (t8 IS NOT NULL AND t8 <> 'NULL') AND t8 NOT IN ('OBJECT', 'ARRAY') THEN s8 END AS location,
        CASE WHEN (t9 IS NOT NULL AND t9 <> 'NULL') AND t9 NOT IN ('OBJECT', 'ARRAY') THEN s9 END AS method,
        CASE WHEN (t10 IS NOT NULL AND t10 <> 'NULL') AND t10 NOT IN ('OBJECT', 'ARRAY') THEN s10 END AS page,
        CASE WHEN (t11 IS NOT NULL AND t11 <> 'NULL') AND NOT (t11 = 'VARCHAR' AND s11 = '') AND (t11 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s11 AS DECIMAL(38,18)) IS NOT NULL AND TRY_CAST(s11 AS DECIMAL(38,18)) = floor(TRY_CAST(s11 AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(s11 AS DECIMAL(38,18)) AS BIGINT) IS NOT NULL) THEN CAST(TRY_CAST(s11 AS DECIMAL(38,18)) AS BIGINT) END AS registration,
        CASE WHEN (t12 IS NOT NULL AND t12 <> 'NULL') AND NOT (t12 = 'VARCHAR' AND s12 = '') AND (t12 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s12 AS DECIMAL(38,18)) IS NOT NULL AND TRY_CAST(s12 AS DECIMAL(38,18)) = floor(TRY_CAST(s12 AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(s12 AS DECIMAL(38,18)) AS INTEGER) IS NOT NULL) THEN CAST(TRY_CAST(s12 AS DECIMAL(38,18)) AS INTEGER) END AS session_id,
        CASE WHEN (t13 IS NOT NULL AND t13 <> 'NULL') AND t13 NOT IN ('OBJECT', 'ARRAY') THEN s13 END AS song,
        CASE WHEN (t14 IS NOT NULL AND t14 <> 'NULL') AND NOT (t14 = 'VARCHAR' AND s14 = '') AND (t14 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s14 AS DECIMAL(38,18)) IS NOT NULL AND TRY_CAST(s14 AS DECIMAL(38,18)) = floor(TRY_CAST(s14 AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(s14 AS DECIMAL(38,18)) AS INTEGER) IS NOT NULL) THEN CAST(TRY_CAST(s14 AS DECIMAL(38,18)) AS INTEGER) END AS status,
        CASE WHEN (t15 IS NOT NULL AND t15 <> 'NULL') AND NOT (t15 = 'VARCHAR' AND s15 = '') AND (t15 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s15 AS DECIMAL(38,18)) IS NOT NULL AND TRY_CAST(s15 AS DECIMAL(38,18)) = floor(TRY_CAST(s15 AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(s15 AS DECIMAL(38,18)) AS BIGINT) IS NOT NULL) THEN CAST(TRY_CAST(s15 AS DECIMAL(38,18)) AS BIGINT) END AS ts,
        CASE WHEN (t16 IS NOT NULL AND t16 <> 'NULL') AND t16 NOT IN ('OBJECT', 'ARRAY') THEN s16 END AS user_agent,
        CASE WHEN (t17 IS NOT NULL AND t17 <> 'NULL') AND NOT (t17 = 'VARCHAR' AND s17 = '') AND (t17 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s17 AS DECIMAL(38,18)) IS NOT NULL AND TRY_CAST(s17 AS DECIMAL(38,18)) = floor(TRY_CAST(s17 AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(s17 AS DECIMAL(38,18)) AS INTEGER) IS NOT NULL) THEN CAST(TRY_CAST(s17 AS DECIMAL(38,18)) AS INTEGER) END AS user_id,
        CASE WHEN ((t0 IS NOT NULL AND t0 <> 'NULL') AND t0 IN ('OBJECT', 'ARRAY')) THEN 'artist' WHEN ((t1 IS NOT NULL AND t1 <> 'NULL') AND t1 IN ('OBJECT', 'ARRAY')) THEN 'auth' WHEN ((t2 IS NOT NULL AND t2 <> 'NULL') AND t2 IN ('OBJECT', 'ARRAY')) THEN 'first_name' WHEN ((t3 IS NOT NULL AND t3 <> 'NULL') AND t3 IN ('OBJECT', 'ARRAY')) THEN 'gender' WHEN ((t4 IS NOT NULL AND t4 <> 'NULL') AND NOT (t4 = 'VARCHAR' AND s4 = '') AND NOT (t4 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s4 AS DECIMAL(38,18)) IS NOT NULL AND TRY_CAST(s4 AS DECIMAL(38,18)) = floor(TRY_CAST(s4 AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(s4 AS DECIMAL(38,18)) AS INTEGER) IS NOT NULL)) THEN 'item_in_session' WHEN ((t5 IS NOT NULL AND t5 <> 'NULL') AND t5 IN ('OBJECT', 'ARRAY')) THEN 'last_name' WHEN ((t6 IS NOT NULL AND t6 <> 'NULL') AND NOT (t6 = 'VARCHAR' AND s6 = '') AND NOT (t6 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(TRY_CAST(s6 AS DECIMAL(38,34)) AS DECIMAL(9,5)) IS NOT NULL)) THEN 'length' WHEN ((t7 IS NOT NULL AND t7 <> 'NULL') AND t7 IN ('OBJECT', 'ARRAY')) THEN 'level' WHEN ((t8 IS NOT NULL AND t8 <> 'NULL') AND t8 IN ('OBJECT', 'ARRAY')) THEN 'location' WHEN ((t9 IS NOT NULL AND t9 <> 'NULL') AND t9 IN ('OBJECT', 'ARRAY')) THEN 'method' WHEN ((t10 IS NOT NULL AND t10 <> 'NULL') AND t10 IN ('OBJECT', 'ARRAY')) THEN 'page' WHEN ((t11 IS NOT NULL AND t11 <> 'NULL') AND NOT (t11 = 'VARCHAR' AND s11 = '') AND NOT (t11 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s11 AS DECIMAL(38,18)) IS NOT NULL AND TRY_CAST(s11 AS DECIMAL(38,18)) = floor(TRY_CAST(s11 AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(s11 AS DECIMAL(38,18)) AS BIGINT) IS NOT NULL)) THEN 'registration' WHEN ((t12 IS NOT NULL AND t12 <> 'NULL') AND NOT (t12 = 'VARCHAR' AND s12 = '') AND NOT (t12 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s12 AS DECIMAL(38,18)) IS NOT NULL AND TRY_CAST(s12 AS DECIMAL(38,18)) = floor(TRY_CAST(s12 AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(s12 AS DECIMAL(38,18)) AS INTEGER) IS NOT NULL)) THEN 'session_id' WHEN ((t13 IS NOT NULL AND t13 <> 'NULL') AND t13 IN ('OBJECT', 'ARRAY')) THEN 'song' WHEN ((t14 IS NOT NULL AND t14 <> 'NULL') AND NOT (t14 = 'VARCHAR' AND s14 = '') AND NOT (t14 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s14 AS DECIMAL(38,18)) IS NOT NULL AND TRY_CAST(s14 AS DECIMAL(38,18)) = floor(TRY_CAST(s14 AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(s14 AS DECIMAL(38,18)) AS INTEGER) IS NOT NULL)) THEN 'status' WHEN ((t15 IS NOT NULL AND t15 <> 'NULL') AND NOT (t15 = 'VARCHAR' AND s15 = '') AND NOT (t15 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s15 AS DECIMAL(38,18)) IS NOT NULL AND TRY_CAST(s15 AS DECIMAL(38,18)) = floor(TRY_CAST(s15 AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(s15 AS DECIMAL(38,18)) AS BIGINT) IS NOT NULL)) THEN 'ts' WHEN ((t16 IS NOT NULL AND t16 <> 'NULL') AND t16 IN ('OBJECT', 'ARRAY')) THEN 'user_agent' WHEN ((t17 IS NOT NULL AND t17 <> 'NULL') AND NOT (t17 = 'VARCHAR' AND s17 = '') AND NOT (t17 IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s17 AS DECIMAL(38,18)) IS NOT NULL AND TRY_CAST(s17 AS DECIMAL(38,18)) = floor(TRY_CAST(s17 AS DECIMAL(38,18))) AND TRY_CAST(TRY_CAST(s17 AS DECIMAL(38,18)) AS INTEGER) IS NOT NULL)) THEN 'user_id' END AS bad_column
    FROM raw
),
good AS (
    SELECT file, ts,
        DATE '1970-01-01' + CAST((ts - (((ts % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER) AS event_day
    FROM converted WHERE bad_column IS NULL
),
named AS (
    SELECT file, CAST(regexp_extract(file, '(\d{4}-\d{2}-\d{2})-events', 1) AS DATE) AS file_date, count(*) AS lines
    FROM log_lines GROUP BY file
)
SELECT n.file, n.file_date, n.lines,
    count(g.file) AS parsed,
    count(*) FILTER (WHERE g.ts IS NOT NULL AND g.event_day < n.file_date) AS late,
    CAST(max(CASE WHEN g.ts IS NOT NULL AND g.event_day < n.file_date THEN n.file_date - g.event_day END) AS INTEGER)
        AS max_late_days
FROM named n LEFT JOIN good g ON g.file = n.file
GROUP BY n.file, n.file_date, n.lines
