-- Valid reviews of books with at least 10 valid reviews.
WITH reviews AS (SELECT DISTINCT ON (review_id) * FROM book_reviews),
valid AS (
  SELECT review_id, asin, coalesce(TRY_CAST(helpful_vote AS INTEGER), 0) AS helpful_up FROM reviews
  WHERE asin IS NOT NULL AND text IS NOT NULL AND length(trim(text, ' ')) > 0
),
eligible AS (SELECT asin FROM valid GROUP BY asin HAVING count(*) >= 10)
SELECT review_id, asin, helpful_up FROM valid WHERE asin IN (SELECT asin FROM eligible)
