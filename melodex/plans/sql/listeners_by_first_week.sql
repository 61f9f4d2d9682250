-- Users by the week of their first play, and how many of them play in every later week.
WITH active AS (
    SELECT DISTINCT user_id,
        CAST(date_trunc('week', DATE '1970-01-01' + CAST((ts - (((ts % 86400000) + 86400000) % 86400000)) // 86400000 AS INTEGER)) AS DATE) AS week
    FROM play_log WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL
),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id
),
sizes AS (
    SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_size,
    count(*) AS listeners, count(*) / cohort_size AS share
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
