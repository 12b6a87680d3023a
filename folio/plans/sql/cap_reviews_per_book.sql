-- Each eligible book's 200 most helpful valid reviews, ties by smaller review_id.
WITH reviews AS (SELECT DISTINCT ON (review_id) * FROM book_reviews),
valid AS (
  SELECT review_id, asin, coalesce(TRY_CAST(helpful_vote AS INTEGER), 0) AS helpful_up FROM reviews
  WHERE asin IS NOT NULL AND text IS NOT NULL AND length(trim(text, ' ')) > 0
),
eligible AS (SELECT asin FROM valid GROUP BY asin HAVING count(*) >= 10),
ranked AS (
  SELECT review_id, asin, helpful_up,
         CAST(row_number() OVER (PARTITION BY asin ORDER BY helpful_up DESC, review_id) AS INTEGER) AS helpful_rank
  FROM valid WHERE asin IN (SELECT asin FROM eligible)
)
SELECT * FROM ranked WHERE helpful_rank <= 200
