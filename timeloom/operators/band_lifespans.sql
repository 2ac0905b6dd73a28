SELECT mbid, y0, y0_source, y_end, y_end_source FROM lifespan_rows
