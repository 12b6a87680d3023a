-- Sentences of the cleaned reviews, split after end punctuation followed by white space.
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
pieces AS (
  SELECT doc_id, asin,
    string_split(regexp_replace(text, '([.!?])[\s\x0b]+', '\1' || chr(57344), 'g'), chr(57344)) AS parts
  FROM docs
),
unnested AS (
  SELECT doc_id, asin, unnest(parts) AS piece, generate_subscripts(parts, 1) AS idx FROM pieces
),
trimmed AS (
  SELECT doc_id, asin, idx, regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sentence
  FROM unnested
),
kept AS (
  SELECT * FROM trimmed
  WHERE length(sentence) + length(regexp_replace(sentence, '[^\x{10000}-\x{10FFFF}]', '', 'g')) >= 10
),
sentences AS (
  SELECT doc_id, asin,
    CAST(row_number() OVER (PARTITION BY doc_id ORDER BY idx) - 1 AS INTEGER) AS sentence_pos, sentence
  FROM kept
)
SELECT doc_id AS review_id, asin, sentence_pos, sentence FROM sentences
