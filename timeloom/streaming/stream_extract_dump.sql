SELECT l.archive,
       count(*) FILTER (WHERE k.kept) AS kept,
       count(*) FILTER (WHERE NOT k.kept) AS dropped,
       count(*) FILTER (WHERE NOT l.ok) AS malformed
FROM dump_record_lines AS l LEFT JOIN dump_record_kept AS k ON k.line_id = l.line_id
GROUP BY l.archive
