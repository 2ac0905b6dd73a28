SELECT DISTINCT genre_mbid, CAST(year AS BIGINT) AS year
FROM (SELECT t.g.mbid AS genre_mbid, unnest(generate_series(greatest(b.y0, 1850), least(b.y_presence_end, 2026))) AS year
      FROM band_rows AS b, unnest(b.genres) AS t(g)
      WHERE b.type = 'Group' AND b.y0 IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM genre_rows AS e WHERE NOT e.density_eligible AND e.genre_mbid IS NOT DISTINCT FROM t.g.mbid)) AS v
WHERE NOT EXISTS (SELECT 1 FROM density_rows AS d WHERE d.genre_mbid IS NOT DISTINCT FROM v.genre_mbid AND d.year = v.year)
