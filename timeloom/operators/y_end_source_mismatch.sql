SELECT mbid, y_end, y_end_source FROM band_rows
WHERE (y_end IS NULL) <> (y_end_source IS NULL)
   OR (y_end_source IS NOT NULL AND y_end_source NOT IN ('declared', 'last_album'))
   OR (y_end_source = 'declared' AND y_end IS DISTINCT FROM y_end_declared)
   OR (y_end_source = 'last_album' AND y_end IS DISTINCT FROM y_last_album)
