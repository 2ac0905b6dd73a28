SELECT f.i, CAST(t.ord - 1 AS INTEGER) AS ord, CAST(p.pos AS INTEGER) AS genre_pos
FROM frieze_rows AS f
JOIN band_rows AS b ON b.mbid = f.mbid, unnest(b.genres) WITH ORDINALITY AS t(g, ord)
JOIN (SELECT genre_mbid, row_number() OVER (ORDER BY genre_mbid NULLS FIRST) - 1 AS pos FROM genre_vocabulary_rows) AS p
  ON p.genre_mbid IS NOT DISTINCT FROM t.g.mbid
