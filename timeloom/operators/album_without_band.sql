SELECT rg_mbid, band_mbid FROM album_rows AS a WHERE NOT EXISTS (SELECT 1 FROM band_rows AS b WHERE b.mbid = a.band_mbid)
