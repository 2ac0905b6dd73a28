SELECT mbid, "begin", "end" FROM corrected_artists
