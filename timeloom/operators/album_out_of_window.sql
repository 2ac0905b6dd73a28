SELECT rg_mbid, y FROM album_rows WHERE y IS NOT NULL AND (y < 1850 OR y > 2026)
