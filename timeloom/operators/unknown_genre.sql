SELECT DISTINCT b.mbid, t.g.mbid AS genre_mbid FROM band_rows AS b, unnest(b.genres) AS t(g)
WHERE NOT EXISTS (SELECT 1 FROM genre_rows AS v WHERE v.genre_mbid IS NOT DISTINCT FROM t.g.mbid)
