SELECT 'y0_source' AS measure, y0_source AS label, count(*) AS n FROM band_rows GROUP BY y0_source
UNION ALL SELECT 'y_end_source', y_end_source, count(*) FROM band_rows GROUP BY y_end_source
UNION ALL SELECT 'placeable', NULL, count(*) FILTER (WHERE y0 IS NOT NULL) FROM band_rows
UNION ALL SELECT 'without_albums', NULL, count(*) FILTER (WHERE n_albums = 0) FROM album_bound_rows
UNION ALL SELECT 'present_sum', NULL, coalesce(sum(present), 0) FROM density_rows
UNION ALL SELECT 'strong_edges', NULL, count(*) FILTER (WHERE shared >= 2) FROM lineage_rows
