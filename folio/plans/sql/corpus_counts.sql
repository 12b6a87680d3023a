-- Corpus size at each stage: reviews, sentences, sentences with tokens, terms, vectors, books.
WITH docs AS (SELECT row_number() OVER () AS doc_id, asin, text FROM prepared_reviews),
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
),
raw_tokens AS (
  SELECT doc_id, asin, sentence_pos, sentence,
    regexp_extract_all(lower(replace(sentence, chr(304), 'i ')), '[a-z0-9]{3,}') AS tokens
  FROM sentences
),
stop AS (
  SELECT list(DISTINCT word) AS words FROM (
    SELECT lower(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word FROM stop_word_lines
  ) WHERE word <> ''
),
tokens AS (
  SELECT doc_id, asin, sentence_pos, sentence,
    list_filter(tokens, lambda t: NOT list_contains(coalesce(stop.words, []), t)) AS tokens
  FROM raw_tokens, stop
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM prepared_reviews) AS input_reviews,
       (SELECT CAST(count(*) AS BIGINT) FROM tokens) AS sentences,
       (SELECT CAST(count(*) AS BIGINT) FROM tokens WHERE len(tokens) > 0) AS tokenized_sentences,
       (SELECT CAST(count(DISTINCT t) AS BIGINT) FROM (SELECT unnest(tokens) AS t FROM tokens)) AS vocabulary,
       (SELECT CAST(count(*) AS BIGINT) FROM tokens WHERE len(tokens) > 0) AS vectorized_sentences,
       (SELECT CAST(count(DISTINCT asin) AS BIGINT) FROM tokens WHERE len(tokens) > 0) AS output_books
