-- Distinct invalid reviews per reason, the first reason that applies.
WITH reviews AS (SELECT DISTINCT ON (review_id) * FROM book_reviews),
reasons AS (
  SELECT review_id,
    CASE WHEN asin IS NULL THEN 'missing asin'
         WHEN text IS NULL THEN 'missing text'
         WHEN length(trim(text, ' ')) = 0 THEN 'blank text' END AS reason
  FROM reviews
)
SELECT reason, CAST(count(*) AS BIGINT) AS n_reviews FROM reasons WHERE reason IS NOT NULL GROUP BY reason
