-- Books with at least 10 valid reviews, with valid and capped (at most 200) counts.
WITH reviews AS (SELECT DISTINCT ON (review_id) * FROM book_reviews),
valid AS (
  SELECT * FROM reviews
  WHERE asin IS NOT NULL AND text IS NOT NULL AND length(trim(text, ' ')) > 0
),
sizes AS (SELECT asin, count(*) AS n FROM valid GROUP BY asin)
SELECT asin, CAST(n AS BIGINT) AS valid_reviews, CAST(least(n, 200) AS BIGINT) AS capped_reviews
FROM sizes WHERE n >= 10
