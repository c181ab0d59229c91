-- Edges per label and in total.
WITH e AS (
  SELECT 'author_of' AS label, count(*) AS edges FROM mag_paper_authors WHERE author_id IS NOT NULL AND paper_id IS NOT NULL
  UNION ALL SELECT 'affiliated_with', count(*) FROM mag_paper_authors WHERE author_id IS NOT NULL AND affiliation_id IS NOT NULL
  UNION ALL SELECT 'published_in', count(*) FROM mag_papers WHERE journal_id IS NOT NULL
  UNION ALL SELECT 'presented_at', count(*) FROM mag_papers WHERE conference_instance_id IS NOT NULL
  UNION ALL SELECT 'instance_of', count(*) FROM (SELECT DISTINCT conference_instance_id, conference_series_id FROM mag_papers WHERE conference_instance_id IS NOT NULL AND conference_series_id IS NOT NULL)
  UNION ALL SELECT 'belongs_to', count(*) FROM mag_paper_fields WHERE paper_id IS NOT NULL AND field_of_study_id IS NOT NULL
  UNION ALL SELECT 'child_of', count(*) FROM mag_field_children WHERE child_field_of_study_id IS NOT NULL AND field_of_study_id IS NOT NULL
  UNION ALL SELECT 'references', count(*) FROM mag_references WHERE paper_id IS NOT NULL AND paper_reference_id IS NOT NULL
)
SELECT label, edges FROM e UNION ALL SELECT 'total', sum(edges)::BIGINT FROM e
