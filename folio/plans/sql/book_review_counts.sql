-- Valid reviews per book: one row per review_id, asin compared exactly.
WITH reviews AS (SELECT DISTINCT ON (review_id) * FROM book_reviews),
valid AS (
  SELECT * FROM reviews
  WHERE asin IS NOT NULL AND text IS NOT NULL AND length(trim(text, ' ')) > 0
)
SELECT asin, CAST(count(*) AS BIGINT) AS n_reviews FROM valid GROUP BY asin
