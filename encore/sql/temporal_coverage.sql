-- Award rows per year over the full year range (missing years as 0) and parseable ISO-8601 timestamps.
WITH per_year AS (
    SELECT year, count(*)::BIGINT AS rows,
        count(*) FILTER (WHERE regexp_full_match(trim(published_at), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})')
                           AND try_strptime(substr(trim(published_at), 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL)::BIGINT AS parseable_published,
        count(*) FILTER (WHERE regexp_full_match(trim(updated_at), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})')
                           AND try_strptime(substr(trim(updated_at), 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL)::BIGINT AS parseable_updated
    FROM award_nominations WHERE year IS NOT NULL GROUP BY year
),
years AS (
    SELECT unnest(generate_series(min(year), max(year))) AS year FROM per_year
)
SELECT y.year::INTEGER AS year, coalesce(p.rows, 0) AS rows, coalesce(p.parseable_published, 0) AS parseable_published,
       coalesce(p.parseable_updated, 0) AS parseable_updated
FROM years y LEFT JOIN per_year p USING (year)
