SELECT coalesce(l.src, r.src) AS src, coalesce(l.dst, r.dst) AS dst, l.shared, r.shared AS expected
FROM lineage_rows AS l
FULL OUTER JOIN (SELECT a.i AS src, b.i AS dst, CAST(least(count(DISTINCT a.p), 255) AS SMALLINT) AS shared
                 FROM (SELECT DISTINCT m.person_mbid AS p, f.i, bd.y0 FROM member_rows AS m
                       JOIN frieze_rows AS f ON f.mbid = m.band_mbid JOIN band_rows AS bd ON bd.mbid = f.mbid) AS a
                 JOIN (SELECT DISTINCT m.person_mbid AS p, f.i, bd.y0 FROM member_rows AS m
                       JOIN frieze_rows AS f ON f.mbid = m.band_mbid JOIN band_rows AS bd ON bd.mbid = f.mbid) AS b
                   ON a.p = b.p AND a.y0 < b.y0
                 GROUP BY a.i, b.i) AS r ON r.src = l.src AND r.dst = l.dst
WHERE l.shared IS DISTINCT FROM r.shared
