-- Latest version per work id.
SELECT id, updated_date, cited_by_count, versions FROM (
  SELECT id, updated_date, cited_by_count, count(*) OVER (PARTITION BY id) AS versions,
    row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST, cited_by_count DESC NULLS LAST, title ASC NULLS LAST) AS rn
  FROM openalex_works
) WHERE rn = 1
