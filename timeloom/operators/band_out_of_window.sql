SELECT mbid, y0 FROM band_rows WHERE y0 IS NOT NULL AND (y0 < 1850 OR y0 > 2026)
