SELECT line_id, member, CASE WHEN ok THEN 'record' ELSE 'malformed' END AS status,
       CASE WHEN ok THEN json_extract_string(clean, '$.id') END AS record_id
FROM dump_record_lines
