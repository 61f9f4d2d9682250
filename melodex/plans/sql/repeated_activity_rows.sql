-- Activity rows occurring more than once, with their copy count.
SELECT session_id, item_in_session, ts, user_id, page, copies FROM (
    SELECT *, count(*) AS copies FROM play_log GROUP BY ALL
) WHERE copies >= 2
