SELECT mbid, genres FROM band_rows
