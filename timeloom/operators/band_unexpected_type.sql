SELECT mbid, type FROM band_rows WHERE type IS NULL OR type NOT IN ('Group', 'Orchestra', 'Choir')
