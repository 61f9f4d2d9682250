-- Every state of a user's attributes with the time from its first play to the first play that shows another.
WITH moments AS (
    SELECT user_id, ts, min({'f': first_name, 'l': last_name, 'g': gender, 'v': level}) AS state
    FROM play_log WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, ts
    HAVING count(DISTINCT {'f': first_name, 'l': last_name, 'g': gender, 'v': level}) = 1
),
marked AS (
    SELECT *, row_number() OVER w AS place, lag(state) OVER w AS before FROM moments WINDOW w AS (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, state.f AS first_name, state.l AS last_name, state.g AS gender, state.v AS level,
    ts AS valid_from, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS valid_to
FROM marked WHERE place = 1 OR state IS DISTINCT FROM before
