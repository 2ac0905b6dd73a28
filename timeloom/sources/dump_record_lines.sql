-- dump_record_lines: dump-member lines that start with '{' after stripping ASCII white space,
-- with ok = the text is exactly one JSON value. Raw control characters are allowed inside
-- strings: a tab (valid white space outside strings too) is read as a space, any other one as a
-- letter, which is valid inside a string and invalid outside it.
SELECT line_id, archive, member, t, json_valid(clean) AS ok, clean
FROM (SELECT *, regexp_replace(replace(t, chr(9), ' '), '[\x00-\x08\x0a-\x1f]', 'x', 'g') AS clean
      FROM (SELECT line_id, archive, member,
                   trim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS t
            FROM dump_lines WHERE starts_with(member, 'mbdump/')) AS v) AS w
WHERE starts_with(t, '{')
