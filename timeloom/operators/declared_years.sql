SELECT mbid, y0_declared, y_end_declared FROM dated_artists
