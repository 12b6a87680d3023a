-- Books covered by the cleaned reviews and reviews per book.
WITH reviews AS (SELECT DISTINCT ON (review_id) * FROM book_reviews),
valid AS (
  SELECT * FROM reviews
  WHERE asin IS NOT NULL AND text IS NOT NULL AND length(trim(text, ' ')) > 0
),
cleaned_all AS (
  SELECT review_id, asin,
    regexp_replace(
      regexp_replace(
        regexp_replace(
          regexp_replace(coalesce(text, ''), '<[^>]+>', '', 'g'),
          'http[^\s\x0b]+|www[^\s\x0b]+', '', 'g'),
        '[\s\x0b]+', ' ', 'g'),
      '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
  FROM valid
),
docs AS (
  SELECT review_id AS doc_id, asin, text FROM cleaned_all
  WHERE text <> '' AND length(text) BETWEEN 50 AND 2000
),
sizes AS (SELECT asin, count(*) AS n FROM docs GROUP BY asin)
SELECT CAST(count(*) AS BIGINT) AS books, avg(n) AS avg_reviews_per_book,
       CAST(min(n) AS BIGINT) AS min_reviews_per_book, CAST(max(n) AS BIGINT) AS max_reviews_per_book
FROM sizes
