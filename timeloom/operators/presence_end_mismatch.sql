SELECT b.mbid FROM band_rows AS b
JOIN (SELECT mbid, y_presence_end FROM band_rows WHERE y0 IS NOT NULL) AS p ON p.mbid = b.mbid
WHERE b.y_presence_end IS DISTINCT FROM p.y_presence_end
