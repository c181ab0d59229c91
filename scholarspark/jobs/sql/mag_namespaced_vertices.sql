-- All vertices with label-prefixed ids.
SELECT DISTINCT 'p:' || paper_id AS id, 'paper' AS label FROM mag_papers
UNION ALL SELECT DISTINCT 'au:' || author_id, 'author' FROM mag_paper_authors
UNION ALL SELECT DISTINCT 'af:' || affiliation_id, 'affiliation' FROM mag_paper_authors WHERE affiliation_id IS NOT NULL
UNION ALL SELECT DISTINCT 'j:' || journal_id, 'journal' FROM mag_papers WHERE journal_id IS NOT NULL
UNION ALL SELECT DISTINCT 'ci:' || conference_instance_id, 'conference_instance' FROM mag_papers WHERE conference_instance_id IS NOT NULL
UNION ALL SELECT DISTINCT 'cs:' || conference_series_id, 'conference_series' FROM mag_papers WHERE conference_series_id IS NOT NULL
UNION ALL SELECT DISTINCT 'f:' || field_of_study_id, 'field' FROM mag_fields
