SELECT genre_mbid, year FROM density_rows WHERE year < 1850 OR year > 2026
