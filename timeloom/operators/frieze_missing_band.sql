SELECT DISTINCT b.mbid FROM band_rows AS b
WHERE b.type = 'Group' AND b.y0 IS NOT NULL
  AND EXISTS (SELECT 1 FROM unnest(b.genres) AS t(g), genre_rows AS e WHERE e.density_eligible AND e.genre_mbid IS NOT DISTINCT FROM t.g.mbid)
  AND b.mbid NOT IN (SELECT mbid FROM frieze_rows)
