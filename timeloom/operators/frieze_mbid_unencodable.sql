SELECT i, mbid FROM frieze_rows
WHERE mbid IS NULL OR NOT regexp_full_match(mbid, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
