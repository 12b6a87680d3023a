-- Distinct reviews whose stored text has 50 to 2000 code points.
WITH reviews AS (SELECT DISTINCT ON (review_id) * FROM book_reviews)
SELECT review_id, asin, text, CAST(length(text) AS INTEGER) AS text_length FROM reviews
WHERE text IS NOT NULL AND text <> '' AND length(text) BETWEEN 50 AND 2000
