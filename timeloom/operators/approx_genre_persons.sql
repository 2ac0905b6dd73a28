SELECT t.g.mbid AS genre_mbid, CAST(count(DISTINCT m.person_mbid) AS DOUBLE) AS persons
FROM raw_artists AS a, unnest(a.genres) AS t(g)
JOIN member_rows AS m ON m.band_mbid = a.mbid
WHERE t.g.mbid IS NOT NULL
GROUP BY t.g.mbid
