SELECT mbid, y0, y_presence_end FROM band_rows WHERE y0 IS NOT NULL
