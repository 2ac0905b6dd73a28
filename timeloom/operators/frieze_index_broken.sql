SELECT 'duplicate_i' AS problem, i FROM frieze_rows GROUP BY i HAVING count(*) > 1
UNION ALL SELECT 'distinct_mismatch', NULL FROM frieze_rows HAVING count(*) <> count(DISTINCT i)
UNION ALL SELECT 'max_mismatch', NULL FROM frieze_rows HAVING count(*) > 0 AND max(i) + 1 <> count(*)
