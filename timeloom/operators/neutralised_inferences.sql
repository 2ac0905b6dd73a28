SELECT count(*) FILTER (WHERE y0_declared IS NULL AND y_first_album > y_end_declared) AS first_album_after_declared_end,
       count(*) FILTER (WHERE y_end_declared IS NULL AND y_last_album < y0_declared) AS last_album_before_declared_begin,
       count(*) FILTER (WHERE y0_declared IS NULL AND y_first_album IS NOT NULL AND begin_below_min_year) AS first_album_with_begin_below_min_year
FROM lifespan_rows
