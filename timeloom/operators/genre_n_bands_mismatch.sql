SELECT v.genre_mbid, v.n_bands FROM genre_rows AS v
LEFT JOIN (SELECT t.g.mbid AS g, count(*) AS n FROM band_rows AS b, unnest(b.genres) AS t(g) GROUP BY t.g.mbid) AS c
  ON c.g IS NOT DISTINCT FROM v.genre_mbid
WHERE v.n_bands <> coalesce(c.n, 0)
