-- Precision and Wilson 95% interval of y/n labels per method and overall; half to even at 4 places.
WITH labelled AS (
    SELECT match_method, lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS l FROM match_reviews
),
counts AS (
    SELECT CASE WHEN GROUPING(match_method) = 1 THEN 'overall' ELSE match_method END AS match_method,
           count(*) FILTER (WHERE l IN ('y', 'n'))::BIGINT AS n,
           count(*) FILTER (WHERE l = 'y')::BIGINT AS k
    FROM labelled GROUP BY GROUPING SETS ((match_method), ())
),
wilson AS (
    SELECT *, k::DOUBLE / nullif(n, 0) AS p, 1.959964 AS z FROM counts
)
SELECT match_method, n, k,
    CASE WHEN n = 0 THEN 0.0 ELSE round_even(p, 4) END AS precision,
    CASE WHEN n = 0 THEN 0.0 ELSE round_even(greatest(0.0, (p + z * z / (2 * n)) / (1 + z * z / n)
        - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n)), 4) END AS ci_lower,
    CASE WHEN n = 0 THEN 0.0 ELSE round_even(least(1.0, (p + z * z / (2 * n)) / (1 + z * z / n)
        + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n)), 4) END AS ci_upper
FROM wilson
