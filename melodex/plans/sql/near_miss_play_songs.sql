-- Unmatched plays that match a song record ignoring case, outer spaces and 0.00001 s of length.
WITH gaps AS (
    SELECT p.artist, p.song, p.length, count(*) AS plays
    FROM play_log p
    WHERE p.page = 'NextSong' AND p.ts IS NOT NULL AND p.user_id IS NOT NULL
      AND NOT EXISTS (
        SELECT 1 FROM song_records s
        WHERE s.song_id IS NOT NULL AND s.artist_id IS NOT NULL
          AND s.artist_name = p.artist AND s.title = p.song AND s.duration = p.length)
    GROUP BY p.artist, p.song, p.length
)
SELECT g.artist, g.song, g.length, max(g.plays) AS plays, count(DISTINCT s.song_id) AS songs
FROM gaps g
JOIN song_records s
  ON s.song_id IS NOT NULL AND s.artist_id IS NOT NULL
 AND lower(trim(s.artist_name, ' ')) = lower(trim(g.artist, ' '))
 AND lower(trim(s.title, ' ')) = lower(trim(g.song, ' '))
 AND abs(s.duration - g.length) <= 0.00001
GROUP BY g.artist, g.song, g.length
