-- Edge tables per label; null ends dropped, repeats kept (instance_of distinct).
SELECT 'author_of' AS label, author_id AS src, paper_id AS dst, CAST(NULL AS FLOAT) AS weight FROM mag_paper_authors WHERE author_id IS NOT NULL AND paper_id IS NOT NULL
UNION ALL SELECT 'affiliated_with', author_id, affiliation_id, NULL FROM mag_paper_authors WHERE author_id IS NOT NULL AND affiliation_id IS NOT NULL
UNION ALL SELECT 'published_in', paper_id, journal_id, NULL FROM mag_papers WHERE journal_id IS NOT NULL
UNION ALL SELECT 'presented_at', paper_id, conference_instance_id, NULL FROM mag_papers WHERE conference_instance_id IS NOT NULL
UNION ALL SELECT DISTINCT 'instance_of', conference_instance_id, conference_series_id, NULL FROM mag_papers WHERE conference_instance_id IS NOT NULL AND conference_series_id IS NOT NULL
UNION ALL SELECT 'belongs_to', paper_id, field_of_study_id, score FROM mag_paper_fields WHERE paper_id IS NOT NULL AND field_of_study_id IS NOT NULL
UNION ALL SELECT 'child_of', child_field_of_study_id, field_of_study_id, NULL FROM mag_field_children WHERE child_field_of_study_id IS NOT NULL AND field_of_study_id IS NOT NULL
UNION ALL SELECT 'references', paper_id, paper_reference_id, NULL FROM mag_references WHERE paper_id IS NOT NULL AND paper_reference_id IS NOT NULL
