-- single_artist_release_rows: releases with one distinct non-NULL credited id that is a known band,
-- dated in the window, any secondary types.
SELECT artists_d[1] AS band_mbid, mbid AS rg_mbid, y, secondary
FROM (SELECT *, list_distinct(artists) AS artists_d,
             CASE WHEN regexp_matches(date, '^[0-9]{4}') THEN CAST(substr(date, 1, 4) AS INTEGER) END AS y
      FROM raw_release_groups) AS v
WHERE len(artists_d) = 1 AND y BETWEEN 1850 AND 2026 AND artists_d[1] IN (SELECT mbid FROM raw_artists)
