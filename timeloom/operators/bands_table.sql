SELECT * FROM band_rows
