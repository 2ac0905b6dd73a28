-- lifespan_rows: dated artists with album bounds and the inferred lifespan with its sources.
SELECT *,
       CASE WHEN y0_declared IS NOT NULL THEN y0_declared WHEN first_ok THEN y_first_album END AS y0,
       CASE WHEN y0_declared IS NOT NULL THEN 'declared' WHEN first_ok THEN 'first_album' END AS y0_source,
       CASE WHEN y_end_declared IS NOT NULL THEN y_end_declared WHEN last_ok THEN y_last_album END AS y_end,
       CASE WHEN y_end_declared IS NOT NULL THEN 'declared' WHEN last_ok THEN 'last_album' END AS y_end_source
FROM (SELECT d.*, bo.y_first_album, bo.y_last_album, bo.n_albums,
             (bo.y_first_album IS NOT NULL AND (d.y_end_declared IS NULL OR bo.y_first_album <= d.y_end_declared)
              AND NOT d.begin_below_min_year) AS first_ok,
             (bo.y_last_album IS NOT NULL AND (d.y0_declared IS NULL OR bo.y_last_album >= d.y0_declared)) AS last_ok
      FROM dated_artists AS d JOIN album_bound_rows AS bo ON bo.mbid = d.mbid) AS v
