SELECT a.rg_mbid FROM album_rows AS a JOIN raw_release_groups AS r ON r.mbid = a.rg_mbid
WHERE len(list_filter(r.secondary, lambda s: s IS NOT NULL AND s NOT IN ('Soundtrack', 'Demo'))) > 0
