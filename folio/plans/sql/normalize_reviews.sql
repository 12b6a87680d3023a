-- Every distinct review with the normalized columns added; times as UTC timestamps without zone.
WITH reviews AS (SELECT DISTINCT ON (review_id) * FROM book_reviews)
SELECT review_id, asin, parent_asin, user_id, rating, title, text, images, helpful_vote, verified_purchase,
       review_time AT TIME ZONE 'UTC' AS review_time, received_at AT TIME ZONE 'UTC' AS received_at,
       text AS reviewText, title AS summary, CAST(rating AS DOUBLE) AS overall,
       coalesce(TRY_CAST(helpful_vote AS INTEGER), 0) AS helpful_up,
       coalesce(TRY_CAST(helpful_vote AS INTEGER), 0) AS helpful_total
FROM reviews
