SELECT b.mbid, b.y_first_album FROM band_rows AS b
LEFT JOIN (SELECT band_mbid, min(y) AS y FROM album_rows GROUP BY band_mbid) AS a ON a.band_mbid = b.mbid
WHERE b.y_first_album IS DISTINCT FROM a.y
