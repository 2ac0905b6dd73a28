SELECT mbid, y_end_declared, y_end FROM band_rows WHERE y_end_declared < 1850 OR y_end < 1850
