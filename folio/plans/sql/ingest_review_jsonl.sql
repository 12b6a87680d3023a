-- Lines that are one well-formed JSON object, parsed into the declared fields.
-- A missing field, a JSON null or a value of another JSON type gives null; blank lines give nothing.
WITH objects AS (
  SELECT file_name, line_no, line FROM review_jsonl
  WHERE NOT regexp_matches(line, '^[\s\x0b]*$') AND json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT file_name, line_no,
  CASE WHEN json_type(line, '$.rating') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(line, '$.rating') AS DOUBLE) END AS rating,
  CASE WHEN json_type(line, '$.title') = 'VARCHAR' THEN json_extract_string(line, '$.title') END AS title,
  CASE WHEN json_type(line, '$.text') = 'VARCHAR' THEN json_extract_string(line, '$.text') END AS text,
  CASE WHEN json_type(line, '$.images') = 'ARRAY'
       THEN CAST(json_extract(line, '$.images') AS VARCHAR[]) END AS images,
  CASE WHEN json_type(line, '$.asin') = 'VARCHAR' THEN json_extract_string(line, '$.asin') END AS asin,
  CASE WHEN json_type(line, '$.parent_asin') = 'VARCHAR' THEN json_extract_string(line, '$.parent_asin') END AS parent_asin,
  CASE WHEN json_type(line, '$.user_id') = 'VARCHAR' THEN json_extract_string(line, '$.user_id') END AS user_id,
  CASE WHEN json_type(line, '$.timestamp') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(line, '$.timestamp') AS BIGINT) END AS timestamp,
  CASE WHEN json_type(line, '$.helpful_vote') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(line, '$.helpful_vote') AS BIGINT) END AS helpful_vote,
  CASE WHEN json_type(line, '$.verified_purchase') = 'BOOLEAN'
       THEN CAST(json_extract(line, '$.verified_purchase') AS BOOLEAN) END AS verified_purchase
FROM objects
