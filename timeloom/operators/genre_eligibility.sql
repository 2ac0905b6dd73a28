SELECT genre_mbid, density_eligible FROM genre_rows
