-- candidate_release_rows: album releases dated in the window with no secondary type beyond Soundtrack/Demo.
SELECT mbid AS rg_mbid, title, y,
       list_sort(list_distinct(artists)) AS credited,
       len(list_distinct(artists)) > 1 AS multi,
       coalesce(list_contains(secondary, 'Soundtrack'), false) AS soundtrack
FROM (SELECT *, CASE WHEN regexp_matches(date, '^[0-9]{4}') THEN CAST(substr(date, 1, 4) AS INTEGER) END AS y
      FROM raw_release_groups) AS v
WHERE y BETWEEN 1850 AND 2026
  AND len(list_filter(secondary, lambda s: s IS NOT NULL AND s NOT IN ('Soundtrack', 'Demo'))) = 0
