SELECT p.mbid, p.y0, p.y_presence_end
FROM (SELECT mbid, y0, y_presence_end FROM band_rows WHERE y0 IS NOT NULL) AS p
LEFT JOIN band_rows AS b ON b.mbid = p.mbid
WHERE p.y_presence_end < p.y0 OR p.y_presence_end > 2026
   OR p.y_presence_end IS DISTINCT FROM least(2026, coalesce(b.y_end, b.y0))
