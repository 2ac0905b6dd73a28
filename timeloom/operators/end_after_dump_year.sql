SELECT mbid, y_end_declared FROM band_rows WHERE y_end_declared > 2026
