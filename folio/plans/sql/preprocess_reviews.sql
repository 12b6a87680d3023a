-- Valid distinct reviews, cleaned, with 50 to 2000 code points left.
WITH reviews AS (SELECT DISTINCT ON (review_id) * FROM book_reviews),
valid AS (
  SELECT * FROM reviews
  WHERE asin IS NOT NULL AND text IS NOT NULL AND length(trim(text, ' ')) > 0
),
cleaned AS (
  SELECT review_id, asin,
    regexp_replace(
      regexp_replace(
        regexp_replace(
          regexp_replace(coalesce(text, ''), '<[^>]+>', '', 'g'),
          'http[^\s\x0b]+|www[^\s\x0b]+', '', 'g'),
        '[\s\x0b]+', ' ', 'g'),
      '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
  FROM valid
)
SELECT review_id, asin, text, CAST(length(text) AS INTEGER) AS text_length FROM cleaned
WHERE text <> '' AND length(text) BETWEEN 50 AND 2000
