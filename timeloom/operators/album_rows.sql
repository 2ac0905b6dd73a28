-- album_rows: candidates credited to exactly one distinct artist who is a known band.
SELECT c.credited[1] AS band_mbid, c.rg_mbid, c.title, c.y, c.soundtrack
FROM candidate_release_rows AS c
WHERE len(c.credited) = 1 AND c.credited[1] IN (SELECT mbid FROM raw_artists)
