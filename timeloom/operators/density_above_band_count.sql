SELECT d.genre_mbid, d.year, d.present FROM density_rows AS d
LEFT JOIN genre_rows AS g ON g.genre_mbid IS NOT DISTINCT FROM d.genre_mbid
WHERE g.n_bands IS NULL OR d.present > g.n_bands
