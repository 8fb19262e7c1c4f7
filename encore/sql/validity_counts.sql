-- Raw rows failing each validity predicate (a null input never fails).
WITH cat AS (
    SELECT count(*) AS n,
        count(*) FILTER (WHERE popularity NOT BETWEEN 0 AND 100) AS popularity_out_of_range,
        count(*) FILTER (WHERE duration_ms = 0) AS duration_zero,
        count(*) FILTER (WHERE duration_ms > 600000) AS duration_over_10_min,
        count(*) FILTER (WHERE loudness > 0) AS loudness_positive,
        count(*) FILTER (WHERE tempo <= 0) AS tempo_not_positive,
        count(*) FILTER (WHERE coalesce(danceability NOT BETWEEN 0 AND 1, false) OR coalesce(energy NOT BETWEEN 0 AND 1, false)
                            OR coalesce(valence NOT BETWEEN 0 AND 1, false)) AS audio_out_of_range,
        count(*) FILTER (WHERE key = -1) AS key_unknown
    FROM catalogue_listings
),
awd AS (
    SELECT count(*) AS n,
        count(*) FILTER (WHERE year NOT BETWEEN 1958 AND year(current_date)) AS year_out_of_range,
        count(*) FILTER (WHERE category IS NULL OR regexp_replace(category, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = '') AS category_blank,
        count(*) FILTER (WHERE artist IS NULL OR regexp_replace(artist, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = '') AS artist_missing
    FROM award_nominations
),
rows AS (
    SELECT 'catalogue_listings' AS table_name, p.predicate, p.failing, n FROM cat,
        unnest([{'predicate': 'popularity_out_of_range', 'failing': popularity_out_of_range},
                {'predicate': 'duration_zero', 'failing': duration_zero},
                {'predicate': 'duration_over_10_min', 'failing': duration_over_10_min},
                {'predicate': 'loudness_positive', 'failing': loudness_positive},
                {'predicate': 'tempo_not_positive', 'failing': tempo_not_positive},
                {'predicate': 'audio_out_of_range', 'failing': audio_out_of_range},
                {'predicate': 'key_unknown', 'failing': key_unknown}]) AS u(p)
    UNION ALL
    SELECT 'award_nominations', p.predicate, p.failing, n FROM awd,
        unnest([{'predicate': 'year_out_of_range', 'failing': year_out_of_range},
                {'predicate': 'category_blank', 'failing': category_blank},
                {'predicate': 'artist_missing', 'failing': artist_missing}]) AS u(p)
)
SELECT table_name, predicate, failing::BIGINT AS failing_rows, round(100.0 * failing / n, 2) AS failing_pct FROM rows
