-- album_bound_rows: first and last album year and album count of every band.
SELECT a.mbid, s.y_first_album, s.y_last_album, coalesce(s.n, 0) AS n_albums
FROM raw_artists AS a
LEFT JOIN (SELECT band_mbid, min(y) AS y_first_album, max(y) AS y_last_album, count(*) AS n
           FROM album_rows GROUP BY band_mbid) AS s ON s.band_mbid = a.mbid
