-- Count, extremes, mean, exact median and sample standard deviation of numeric raw columns.
SELECT 'catalogue_listings' AS table_name, c.name AS column_name, count(c.v)::BIGINT AS count, min(c.v) AS min, max(c.v) AS max,
       avg(c.v) AS mean, quantile_cont(c.v, 0.5) AS median, stddev_samp(c.v) AS stddev
FROM (
    SELECT unnest([
        {'name': 'popularity', 'v': popularity::DOUBLE}, {'name': 'duration_ms', 'v': duration_ms::DOUBLE},
        {'name': 'danceability', 'v': danceability}, {'name': 'energy', 'v': energy}, {'name': 'valence', 'v': valence},
        {'name': 'acousticness', 'v': acousticness}, {'name': 'speechiness', 'v': speechiness},
        {'name': 'liveness', 'v': liveness}, {'name': 'loudness', 'v': loudness}, {'name': 'tempo', 'v': tempo},
        {'name': 'instrumentalness', 'v': instrumentalness}
    ], recursive := true)
    FROM catalogue_listings
) c
GROUP BY c.name
UNION ALL
SELECT 'award_nominations', 'year', count(year)::BIGINT, min(year)::DOUBLE, max(year)::DOUBLE, avg(year),
       quantile_cont(year::DOUBLE, 0.5), stddev_samp(year)
FROM award_nominations
