-- Papers whose title equals a trimmed, lower-cased original title of the dump.
WITH q AS (
  SELECT DISTINCT lower(regexp_replace(original_title, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS query
  FROM mag_papers WHERE original_title IS NOT NULL
)
SELECT q.query, p.paper_id, p.year, p.doi FROM q JOIN mag_papers p ON p.paper_title = q.query
