SELECT b.mbid, b.y_last_album FROM band_rows AS b
LEFT JOIN (SELECT band_mbid, max(y) AS y FROM album_rows GROUP BY band_mbid) AS a ON a.band_mbid = b.mbid
WHERE b.y_last_album IS DISTINCT FROM a.y
