-- Every (play, song record) pair with equal artist name, title and exact duration.
SELECT p.ts, p.user_id, p.session_id, p.item_in_session, p.level, s.song_id, s.artist_id, s.num_songs
FROM (SELECT * FROM play_log WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL) p
JOIN (SELECT * FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL) s
  ON p.artist = s.artist_name AND p.song = s.title AND p.length = s.duration
