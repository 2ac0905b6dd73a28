-- dump_record_kept: parsed record lines with their keep decision.
SELECT line_id, archive,
       coalesce(CASE archive
                  WHEN 'artist.tar.xz' THEN json_extract_string(clean, '$.type') IN ('Group', 'Orchestra', 'Choir')
                  WHEN 'release-group.tar.xz' THEN json_extract_string(clean, '$."primary-type"') = 'Album'
                END, false) AS kept
FROM dump_record_lines WHERE ok
