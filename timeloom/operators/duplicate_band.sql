SELECT mbid, count(*) AS n FROM band_rows GROUP BY mbid HAVING mbid IS NULL OR count(*) > 1
