-- density_rows: groups present per eligible genre and year, years clipped to 1850..2026.
SELECT genre_mbid, CAST(year AS BIGINT) AS year, count(*) AS present
FROM (SELECT g.mbid AS genre_mbid, unnest(generate_series(greatest(b.y0, 1850), least(b.y_presence_end, 2026))) AS year
      FROM band_rows AS b, unnest(b.genres) AS t(g)
      WHERE b.type = 'Group' AND b.y0 IS NOT NULL
        AND EXISTS (SELECT 1 FROM genre_rows AS e WHERE e.density_eligible AND e.genre_mbid IS NOT DISTINCT FROM g.mbid)) AS v
GROUP BY genre_mbid, year
