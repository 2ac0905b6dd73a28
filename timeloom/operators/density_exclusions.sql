SELECT count(*) AS genres, coalesce(sum(n_bands), 0) AS band_genre_pairs FROM genre_rows WHERE NOT density_eligible
