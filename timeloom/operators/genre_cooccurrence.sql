SELECT x.g AS genre_a, y.g AS genre_b, count(*) AS n_bands
FROM (SELECT DISTINCT a.mbid, t.g.mbid AS g FROM raw_artists AS a, unnest(a.genres) AS t(g) WHERE t.g.mbid IS NOT NULL) AS x
JOIN (SELECT DISTINCT a.mbid, t.g.mbid AS g FROM raw_artists AS a, unnest(a.genres) AS t(g) WHERE t.g.mbid IS NOT NULL) AS y
  ON x.mbid = y.mbid AND x.g < y.g
GROUP BY x.g, y.g
