-- lineage_rows: edges between timeline bands sharing a person, earlier start year to later.
SELECT a.i AS src, b.i AS dst, CAST(least(count(DISTINCT a.person), 255) AS SMALLINT) AS shared
FROM (SELECT DISTINCT m.person_mbid AS person, f.i, f.y0 FROM member_rows AS m JOIN frieze_rows AS f ON f.mbid = m.band_mbid) AS a
JOIN (SELECT DISTINCT m.person_mbid AS person, f.i, f.y0 FROM member_rows AS m JOIN frieze_rows AS f ON f.mbid = m.band_mbid) AS b
  ON a.person = b.person AND a.y0 < b.y0
GROUP BY a.i, b.i
