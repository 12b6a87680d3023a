-- Review texts without tags and links, white space collapsed, control characters trimmed.
-- Java's \s is [ \t\n\x0b\f\r]; RE2's \s lacks \x0b, so it is added.
WITH reviews AS (SELECT DISTINCT ON (review_id) * FROM book_reviews)
SELECT review_id,
  regexp_replace(
    regexp_replace(
      regexp_replace(
        regexp_replace(coalesce(text, ''), '<[^>]+>', '', 'g'),
        'http[^\s\x0b]+|www[^\s\x0b]+', '', 'g'),
      '[\s\x0b]+', ' ', 'g'),
    '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS clean_text
FROM reviews
