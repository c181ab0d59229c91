-- Rows whose page values are present but not plain ASCII digits.
SELECT paper_id, first_page, last_page,
  coalesce(NOT regexp_full_match(first_page, '[0-9]+'), false) AS first_bad,
  coalesce(NOT regexp_full_match(last_page, '[0-9]+'), false) AS last_bad
FROM mag_papers
WHERE coalesce(NOT regexp_full_match(first_page, '[0-9]+'), false) OR coalesce(NOT regexp_full_match(last_page, '[0-9]+'), false)
