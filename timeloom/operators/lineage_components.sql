WITH RECURSIVE und AS (SELECT src AS a, dst AS b FROM lineage_rows UNION SELECT dst, src FROM lineage_rows),
reach(a, b) AS (SELECT a, b FROM und UNION SELECT r.a, u.b FROM reach AS r JOIN und AS u ON u.a = r.b),
comp AS (SELECT a AS i, least(a, min(b)) AS component FROM reach GROUP BY a)
SELECT i, component, count(*) OVER (PARTITION BY component) AS size FROM comp
