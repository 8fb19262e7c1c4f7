-- Duration in minutes (exact quotient, half to even at 2 places) and four 0/1 outlier flags of kept listings.
WITH kept AS (
    SELECT * FROM catalogue_listings
    WHERE NOT (artists IS NULL OR regexp_replace(artists, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = '')
),
rows AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (PARTITION BY track_id, track_genre ORDER BY source_row_index, artists NULLS FIRST, album_name NULLS FIRST, track_name NULLS FIRST, popularity NULLS FIRST, duration_ms NULLS FIRST, explicit NULLS FIRST, danceability NULLS FIRST, energy NULLS FIRST, valence NULLS FIRST, acousticness NULLS FIRST, speechiness NULLS FIRST, liveness NULLS FIRST, loudness NULLS FIRST, tempo NULLS FIRST, key NULLS FIRST, mode NULLS FIRST, instrumentalness NULLS FIRST, time_signature NULLS FIRST) = 1
)
SELECT
    source_row_index, popularity, duration_ms, loudness, tempo,
    CASE WHEN duration_ms IS NULL THEN NULL ELSE
        (sign(duration_ms) * (abs(duration_ms) // 600 + CASE
            WHEN 2 * (abs(duration_ms) % 600) > 600 THEN 1
            WHEN 2 * (abs(duration_ms) % 600) < 600 THEN 0
            WHEN (abs(duration_ms) // 600) % 2 = 1 THEN 1 ELSE 0 END))::DOUBLE / 100 END AS duration_min,
    CASE WHEN popularity = 0 THEN 1 ELSE 0 END AS is_zero_popularity,
    CASE WHEN duration_ms = 0 OR duration_ms > 600000 THEN 1 ELSE 0 END AS is_outlier_duration,
    CASE WHEN loudness > 0 THEN 1 ELSE 0 END AS is_outlier_loudness,
    CASE WHEN tempo <= 0 THEN 1 ELSE 0 END AS is_outlier_tempo
FROM rows
