-- Rows, null-safe distinct key combinations and surplus rows of the candidate keys.
SELECT table_name, key_columns, rows, distinct_keys, (rows - distinct_keys)::BIGINT AS surplus_rows FROM (
SELECT 'catalogue_listings' AS table_name, 'track_id' AS key_columns, (SELECT count(*) FROM catalogue_listings)::BIGINT AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT track_id FROM catalogue_listings))::BIGINT AS distinct_keys
UNION ALL
SELECT 'catalogue_listings', 'track_id,track_genre', (SELECT count(*) FROM catalogue_listings),
       (SELECT count(*) FROM (SELECT DISTINCT track_id, track_genre FROM catalogue_listings))
UNION ALL
SELECT 'catalogue_listings', 'full_row', (SELECT count(*) FROM catalogue_listings),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_row_index) FROM catalogue_listings))
UNION ALL
SELECT 'award_nominations', 'year,category,nominee,artist', (SELECT count(*) FROM award_nominations),
       (SELECT count(*) FROM (SELECT DISTINCT year, category, nominee, artist FROM award_nominations))
UNION ALL
SELECT 'award_nominations', 'full_row', (SELECT count(*) FROM award_nominations),
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_row_number, loaded_at) FROM award_nominations))
)
