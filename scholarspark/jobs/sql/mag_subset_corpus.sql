-- Sub-corpus of the field 'data processing' as (part, id1, id2) rows.
WITH fields AS (SELECT * FROM mag_fields WHERE normalized_name = 'data processing'),
paper_fields AS (SELECT * FROM mag_paper_fields WHERE field_of_study_id IN (SELECT field_of_study_id FROM fields)),
papers AS (SELECT * FROM mag_papers WHERE paper_id IN (SELECT paper_id FROM paper_fields)),
authorships AS (SELECT * FROM mag_paper_authors WHERE paper_id IN (SELECT paper_id FROM papers)),
refs AS (SELECT * FROM mag_references WHERE paper_id IN (SELECT paper_id FROM papers)
         AND paper_reference_id IN (SELECT paper_id FROM papers))
SELECT 'fields' AS part, field_of_study_id AS id1, CAST(NULL AS BIGINT) AS id2 FROM fields
UNION ALL SELECT 'paper_fields', paper_id, field_of_study_id FROM paper_fields
UNION ALL SELECT 'papers', paper_id, NULL FROM papers
UNION ALL SELECT 'authorships', paper_id, author_id FROM authorships
UNION ALL SELECT 'references', paper_id, paper_reference_id FROM refs
UNION ALL SELECT 'field_children', field_of_study_id, child_field_of_study_id FROM mag_field_children
UNION ALL SELECT DISTINCT 'journals', journal_id, NULL FROM papers WHERE journal_id IS NOT NULL
UNION ALL SELECT DISTINCT 'conference_series', conference_series_id, NULL FROM papers WHERE conference_series_id IS NOT NULL
UNION ALL SELECT DISTINCT 'authors', author_id, NULL FROM authorships WHERE author_id IS NOT NULL
UNION ALL SELECT DISTINCT 'affiliations', affiliation_id, NULL FROM authorships WHERE affiliation_id IS NOT NULL
