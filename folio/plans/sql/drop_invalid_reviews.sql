-- Distinct reviews with a book key and a text that is not only U+0020 spaces; times as UTC timestamps without zone.
WITH reviews AS (SELECT DISTINCT ON (review_id) * FROM book_reviews)
SELECT review_id, asin, parent_asin, user_id, rating, title, text, images, helpful_vote, verified_purchase,
       review_time AT TIME ZONE 'UTC' AS review_time, received_at AT TIME ZONE 'UTC' AS received_at
FROM reviews
WHERE asin IS NOT NULL AND text IS NOT NULL AND length(trim(text, ' ')) > 0
