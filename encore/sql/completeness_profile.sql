-- Nulls and blank texts (Unicode white space only) per raw column.
WITH c AS (
SELECT 'catalogue_listings' AS table_name, 'track_id' AS column_name, count(*) FILTER (WHERE "track_id" IS NULL)::BIGINT AS nulls, (count(*) FILTER (WHERE track_id IS NOT NULL AND regexp_replace("track_id", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = ''))::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'artists' AS column_name, count(*) FILTER (WHERE "artists" IS NULL)::BIGINT AS nulls, (count(*) FILTER (WHERE artists IS NOT NULL AND regexp_replace("artists", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = ''))::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'album_name' AS column_name, count(*) FILTER (WHERE "album_name" IS NULL)::BIGINT AS nulls, (count(*) FILTER (WHERE album_name IS NOT NULL AND regexp_replace("album_name", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = ''))::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'track_name' AS column_name, count(*) FILTER (WHERE "track_name" IS NULL)::BIGINT AS nulls, (count(*) FILTER (WHERE track_name IS NOT NULL AND regexp_replace("track_name", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = ''))::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'popularity' AS column_name, count(*) FILTER (WHERE "popularity" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'duration_ms' AS column_name, count(*) FILTER (WHERE "duration_ms" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'explicit' AS column_name, count(*) FILTER (WHERE "explicit" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'danceability' AS column_name, count(*) FILTER (WHERE "danceability" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'energy' AS column_name, count(*) FILTER (WHERE "energy" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'valence' AS column_name, count(*) FILTER (WHERE "valence" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'acousticness' AS column_name, count(*) FILTER (WHERE "acousticness" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'speechiness' AS column_name, count(*) FILTER (WHERE "speechiness" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'liveness' AS column_name, count(*) FILTER (WHERE "liveness" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'loudness' AS column_name, count(*) FILTER (WHERE "loudness" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'tempo' AS column_name, count(*) FILTER (WHERE "tempo" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'track_genre' AS column_name, count(*) FILTER (WHERE "track_genre" IS NULL)::BIGINT AS nulls, (count(*) FILTER (WHERE track_genre IS NOT NULL AND regexp_replace("track_genre", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = ''))::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'key' AS column_name, count(*) FILTER (WHERE "key" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'mode' AS column_name, count(*) FILTER (WHERE "mode" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'instrumentalness' AS column_name, count(*) FILTER (WHERE "instrumentalness" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'time_signature' AS column_name, count(*) FILTER (WHERE "time_signature" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'source_row_index' AS column_name, count(*) FILTER (WHERE "source_row_index" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM catalogue_listings
UNION ALL
SELECT 'award_nominations' AS table_name, 'source_row_number' AS column_name, count(*) FILTER (WHERE "source_row_number" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM award_nominations
UNION ALL
SELECT 'award_nominations' AS table_name, 'year' AS column_name, count(*) FILTER (WHERE "year" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM award_nominations
UNION ALL
SELECT 'award_nominations' AS table_name, 'title' AS column_name, count(*) FILTER (WHERE "title" IS NULL)::BIGINT AS nulls, (count(*) FILTER (WHERE title IS NOT NULL AND regexp_replace("title", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = ''))::BIGINT AS blanks, count(*)::BIGINT AS n FROM award_nominations
UNION ALL
SELECT 'award_nominations' AS table_name, 'published_at' AS column_name, count(*) FILTER (WHERE "published_at" IS NULL)::BIGINT AS nulls, (count(*) FILTER (WHERE published_at IS NOT NULL AND regexp_replace("published_at", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = ''))::BIGINT AS blanks, count(*)::BIGINT AS n FROM award_nominations
UNION ALL
SELECT 'award_nominations' AS table_name, 'updated_at' AS column_name, count(*) FILTER (WHERE "updated_at" IS NULL)::BIGINT AS nulls, (count(*) FILTER (WHERE updated_at IS NOT NULL AND regexp_replace("updated_at", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = ''))::BIGINT AS blanks, count(*)::BIGINT AS n FROM award_nominations
UNION ALL
SELECT 'award_nominations' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE "category" IS NULL)::BIGINT AS nulls, (count(*) FILTER (WHERE category IS NOT NULL AND regexp_replace("category", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = ''))::BIGINT AS blanks, count(*)::BIGINT AS n FROM award_nominations
UNION ALL
SELECT 'award_nominations' AS table_name, 'nominee' AS column_name, count(*) FILTER (WHERE "nominee" IS NULL)::BIGINT AS nulls, (count(*) FILTER (WHERE nominee IS NOT NULL AND regexp_replace("nominee", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = ''))::BIGINT AS blanks, count(*)::BIGINT AS n FROM award_nominations
UNION ALL
SELECT 'award_nominations' AS table_name, 'artist' AS column_name, count(*) FILTER (WHERE "artist" IS NULL)::BIGINT AS nulls, (count(*) FILTER (WHERE artist IS NOT NULL AND regexp_replace("artist", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = ''))::BIGINT AS blanks, count(*)::BIGINT AS n FROM award_nominations
UNION ALL
SELECT 'award_nominations' AS table_name, 'workers' AS column_name, count(*) FILTER (WHERE "workers" IS NULL)::BIGINT AS nulls, (count(*) FILTER (WHERE workers IS NOT NULL AND regexp_replace("workers", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = ''))::BIGINT AS blanks, count(*)::BIGINT AS n FROM award_nominations
UNION ALL
SELECT 'award_nominations' AS table_name, 'img' AS column_name, count(*) FILTER (WHERE "img" IS NULL)::BIGINT AS nulls, (count(*) FILTER (WHERE img IS NOT NULL AND regexp_replace("img", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = ''))::BIGINT AS blanks, count(*)::BIGINT AS n FROM award_nominations
UNION ALL
SELECT 'award_nominations' AS table_name, 'winner' AS column_name, count(*) FILTER (WHERE "winner" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM award_nominations
UNION ALL
SELECT 'award_nominations' AS table_name, 'loaded_at' AS column_name, count(*) FILTER (WHERE "loaded_at" IS NULL)::BIGINT AS nulls, (0)::BIGINT AS blanks, count(*)::BIGINT AS n FROM award_nominations
)
SELECT table_name, column_name, nulls, blanks, (nulls + blanks)::BIGINT AS missing,
       round(100.0 * (nulls + blanks) / n, 2) AS missing_pct
FROM c
