-- Web pages' HTML cleaned by the review text cleaner.
SELECT page_id,
  regexp_replace(
    regexp_replace(
      regexp_replace(
        regexp_replace(coalesce(html, ''), '<[^>]+>', '', 'g'),
        'http[^\s\x0b]+|www[^\s\x0b]+', '', 'g'),
      '[\s\x0b]+', ' ', 'g'),
    '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS clean_text
FROM pages
