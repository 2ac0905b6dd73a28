SELECT f.i, f.mbid FROM frieze_rows AS f JOIN band_rows AS b ON b.mbid = f.mbid
WHERE NOT EXISTS (SELECT 1 FROM unnest(b.genres) AS t(g), genre_rows AS e
                  WHERE e.density_eligible AND e.genre_mbid IS NOT DISTINCT FROM t.g.mbid)
