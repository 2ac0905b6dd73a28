WITH RECURSIVE reach(src, dst, d) AS (
    SELECT src, dst, 1 FROM lineage_rows
    UNION SELECT r.src, e.dst, r.d + 1 FROM reach AS r JOIN lineage_rows AS e ON e.src = r.dst)
SELECT src AS i, count(DISTINCT dst) AS descendants, CAST(max(d) AS INTEGER) AS depth FROM reach GROUP BY src
