-- Sentences containing each term.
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
),
tf AS (
  SELECT doc_id, asin, sentence_pos, term, count(*) / any_value(n) AS tf FROM (
    SELECT doc_id, asin, sentence_pos, unnest(tokens) AS term, len(tokens) AS n FROM tokens WHERE len(tokens) > 0
  ) GROUP BY doc_id, asin, sentence_pos, term
),
doc_freq AS (
  SELECT term, CAST(count(*) AS BIGINT) AS df FROM (
    SELECT DISTINCT doc_id, sentence_pos, unnest(tokens) AS term FROM tokens WHERE len(tokens) > 0
  ) GROUP BY term
),
total AS (SELECT count(*) AS n FROM sentences),
idf AS (SELECT term, df, ln((total.n + 1.0) / (df + 1.0)) AS idf FROM doc_freq, total),
scores AS (SELECT doc_id, asin, sentence_pos, tf.term, tf * idf AS tfidf FROM tf JOIN idf USING (term))
SELECT term, df FROM doc_freq
