-- Non-blank lines that are not exactly one well-formed JSON object.
SELECT file_name, line_no, line, 'malformed json' AS reason FROM review_jsonl
WHERE NOT regexp_matches(line, '^[\s\x0b]*$')
  AND NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
