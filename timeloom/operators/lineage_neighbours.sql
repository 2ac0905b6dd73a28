SELECT e.i, e.neighbour, e.direction, f.name AS neighbour_name, f.y0 AS neighbour_y0, e.shared
FROM (
    SELECT dst AS i, src AS neighbour, 'earlier' AS direction, shared FROM lineage_rows
    UNION ALL
    SELECT src, dst, 'later', shared FROM lineage_rows
) AS e
JOIN frieze_rows AS f ON f.i = e.neighbour
