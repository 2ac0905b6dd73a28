-- frieze_rows: drawable groups ranked by (y0, mbid) from 0.
SELECT row_number() OVER (ORDER BY b.y0, b.mbid) - 1 AS i, b.mbid, b.name,
       CAST(b.y0 AS SMALLINT) AS y0, CAST(b.y_presence_end AS SMALLINT) AS y1,
       coalesce(b.ended, false) AS ended, coalesce(b.y_end_source = 'declared', false) AS y_end_is_declared,
       CAST(least(bo.n_albums, 255) AS SMALLINT) AS n_albums
FROM band_rows AS b JOIN album_bound_rows AS bo ON bo.mbid = b.mbid
WHERE b.type = 'Group' AND b.y0 IS NOT NULL
  AND EXISTS (SELECT 1 FROM unnest(b.genres) AS t(g), genre_rows AS e
              WHERE e.density_eligible AND e.genre_mbid IS NOT DISTINCT FROM g.mbid)
