-- Distinct stop words: ends stripped of control characters and spaces, lower-cased, blanks dropped.
SELECT DISTINCT lower(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word
FROM stop_word_lines
WHERE lower(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> ''
