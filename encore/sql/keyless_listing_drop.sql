-- Lines whose artist credit is null or only white space (Unicode white space included) are keyless.
SELECT
    count(*)::BIGINT AS input_rows,
    count(*) FILTER (WHERE artists IS NULL OR regexp_replace(artists, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = '')::BIGINT AS dropped_keyless,
    count(*) FILTER (WHERE NOT (artists IS NULL OR regexp_replace(artists, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]', '', 'g') = ''))::BIGINT AS kept_rows
FROM catalogue_listings
