-- Reported songs of plays that match no song record, with play counts.
SELECT p.artist, p.song, p.length, count(*) AS plays
FROM play_log p
WHERE p.page = 'NextSong' AND p.ts IS NOT NULL AND p.user_id IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM song_records s
    WHERE s.song_id IS NOT NULL AND s.artist_id IS NOT NULL
      AND s.artist_name = p.artist AND s.title = p.song AND s.duration = p.length)
GROUP BY p.artist, p.song, p.length
