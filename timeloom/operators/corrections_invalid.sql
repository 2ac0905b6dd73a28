SELECT c.mbid, c.field FROM date_corrections AS c
WHERE c.field NOT IN ('begin', 'end') OR c.mbid NOT IN (SELECT mbid FROM raw_artists)
