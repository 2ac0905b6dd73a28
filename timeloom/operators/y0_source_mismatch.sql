SELECT mbid, y0, y0_source FROM band_rows
WHERE (y0 IS NULL) <> (y0_source IS NULL)
   OR (y0_source IS NOT NULL AND y0_source NOT IN ('declared', 'first_album'))
   OR (y0_source = 'declared' AND y0 IS DISTINCT FROM y0_declared)
   OR (y0_source = 'first_album' AND y0 IS DISTINCT FROM y_first_album)
