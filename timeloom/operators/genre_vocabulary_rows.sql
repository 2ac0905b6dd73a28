-- genre_vocabulary_rows: genre ids carried by bands, smallest name and number of elements.
SELECT g.mbid AS genre_mbid, min(g.name) AS name, count(*) AS n_bands
FROM raw_artists AS a, unnest(a.genres) AS t(g)
GROUP BY g.mbid
