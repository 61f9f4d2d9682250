-- Per user: fact rows, distinct songs, distinct sessions, first and last play hour.
SELECT user_id, count(*) AS plays, count(DISTINCT song_id) AS songs, count(DISTINCT session_id) AS sessions,
    min(start_time) AS first_play, max(start_time) AS last_play
FROM songplays GROUP BY user_id
