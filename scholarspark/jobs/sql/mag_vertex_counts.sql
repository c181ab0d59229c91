-- Vertices per label and in total.
WITH v AS (
  SELECT 'paper' AS label, count(DISTINCT paper_id) AS vertices FROM mag_papers
  UNION ALL SELECT 'author', count(DISTINCT author_id) FROM mag_paper_authors
  UNION ALL SELECT 'affiliation', count(DISTINCT affiliation_id) FROM mag_paper_authors
  UNION ALL SELECT 'journal', count(DISTINCT journal_id) FROM mag_papers
  UNION ALL SELECT 'conference_instance', count(DISTINCT conference_instance_id) FROM mag_papers
  UNION ALL SELECT 'conference_series', count(DISTINCT conference_series_id) FROM mag_papers
  UNION ALL SELECT 'field', count(DISTINCT field_of_study_id) FROM mag_fields
)
SELECT label, vertices FROM v UNION ALL SELECT 'total', sum(vertices)::BIGINT FROM v
