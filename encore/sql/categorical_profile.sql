-- Value distribution of categorical raw columns: distinct values, mode, rarest value, group sizes.
WITH v AS (
SELECT 'catalogue_listings' AS table_name, 'track_genre' AS column_name, CAST("track_genre" AS VARCHAR) AS value FROM catalogue_listings WHERE "track_genre" IS NOT NULL
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'explicit' AS column_name, CAST("explicit" AS VARCHAR) AS value FROM catalogue_listings WHERE "explicit" IS NOT NULL
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'key' AS column_name, CAST("key" AS VARCHAR) AS value FROM catalogue_listings WHERE "key" IS NOT NULL
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'mode' AS column_name, CAST("mode" AS VARCHAR) AS value FROM catalogue_listings WHERE "mode" IS NOT NULL
UNION ALL
SELECT 'catalogue_listings' AS table_name, 'time_signature' AS column_name, CAST("time_signature" AS VARCHAR) AS value FROM catalogue_listings WHERE "time_signature" IS NOT NULL
UNION ALL
SELECT 'award_nominations' AS table_name, 'year' AS column_name, CAST("year" AS VARCHAR) AS value FROM award_nominations WHERE "year" IS NOT NULL
UNION ALL
SELECT 'award_nominations' AS table_name, 'category' AS column_name, CAST("category" AS VARCHAR) AS value FROM award_nominations WHERE "category" IS NOT NULL
UNION ALL
SELECT 'award_nominations' AS table_name, 'winner' AS column_name, CAST("winner" AS VARCHAR) AS value FROM award_nominations WHERE "winner" IS NOT NULL
),
g AS (SELECT table_name, column_name, value, count(*)::BIGINT AS n FROM v GROUP BY ALL)
SELECT table_name, column_name, count(*)::BIGINT AS distinct_values,
    arg_min(value, (-n, value)) AS mode_value, max(n) AS mode_count,
    arg_min(value, (n, value)) AS least_value, min(n) AS least_count,
    min(n) AS min_group, max(n) AS max_group, round(avg(n), 2) AS mean_group
FROM g GROUP BY table_name, column_name
