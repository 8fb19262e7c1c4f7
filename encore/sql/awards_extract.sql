-- The nine raw award columns, winner as 'True' / 'False' text.
SELECT year, title, published_at, updated_at, category, nominee, artist, workers,
       CASE WHEN winner IS NULL THEN NULL WHEN winner THEN 'True' ELSE 'False' END AS winner
FROM award_nominations
