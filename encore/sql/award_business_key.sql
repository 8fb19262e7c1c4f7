-- year|category|nominee|artist with nulls as empty text, and the numeric winner flag.
SELECT
    source_row_number,
    coalesce(year::VARCHAR, '') || '|' || coalesce(category, '') || '|' || coalesce(nominee, '') || '|' || coalesce(artist, '') AS award_bk,
    CASE WHEN winner THEN 1 ELSE 0 END AS winner_flag
FROM award_nominations
