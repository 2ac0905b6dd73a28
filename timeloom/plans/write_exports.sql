SELECT 'bands_timeline' AS name, count(*) FILTER (WHERE y0 IS NOT NULL) AS rows FROM band_rows
UNION ALL SELECT 'bands_rest', count(*) FILTER (WHERE y0 IS NULL) FROM band_rows
UNION ALL SELECT 'genres', count(*) FROM genre_rows
UNION ALL SELECT 'density', count(*) FROM density_rows
