SELECT DISTINCT d.genre_mbid FROM density_rows AS d
JOIN genre_rows AS g ON g.genre_mbid IS NOT DISTINCT FROM d.genre_mbid
WHERE NOT g.density_eligible
