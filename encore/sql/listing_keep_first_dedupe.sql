-- One line per (track_id, track_genre) among non-keyless lines: the smallest source_row_index
-- (lines sharing it ordered by their remaining columns, nulls first).
WITH kept AS (
    SELECT * FROM catalogue_listings
    WHERE NOT (artists IS NULL OR regexp_replace(artists, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = '')
)
SELECT track_id, track_genre, source_row_index, artists, popularity,
       (count(*) OVER (PARTITION BY track_id, track_genre) - 1)::BIGINT AS dropped_duplicates
FROM kept
QUALIFY row_number() OVER (PARTITION BY track_id, track_genre ORDER BY source_row_index, artists NULLS FIRST, album_name NULLS FIRST, track_name NULLS FIRST, popularity NULLS FIRST, duration_ms NULLS FIRST, explicit NULLS FIRST, danceability NULLS FIRST, energy NULLS FIRST, valence NULLS FIRST, acousticness NULLS FIRST, speechiness NULLS FIRST, liveness NULLS FIRST, loudness NULLS FIRST, tempo NULLS FIRST, key NULLS FIRST, mode NULLS FIRST, instrumentalness NULLS FIRST, time_signature NULLS FIRST) = 1
