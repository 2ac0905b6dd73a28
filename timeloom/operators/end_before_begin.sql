SELECT mbid, y0, y_end FROM band_rows WHERE y_end < y0
