-- published_table_rows: row count of each published table.
SELECT 'bands' AS name, count(*) AS rows FROM band_rows
UNION ALL SELECT 'albums', count(*) FROM album_rows
UNION ALL SELECT 'genres', count(*) FROM genre_rows
UNION ALL SELECT 'density', count(*) FROM density_rows
UNION ALL SELECT 'members', count(*) FROM member_rows
UNION ALL SELECT 'frieze', count(*) FROM frieze_rows
UNION ALL SELECT 'lineage', count(*) FROM lineage_rows
