WITH a AS (SELECT patent_id, unnest(assignees, recursive := true) FROM patent_records),
t AS (SELECT patent_id, unnest(attorneys, recursive := true) FROM patent_records),
g AS (SELECT patent_id, unnest(gov_orgs, recursive := true) FROM patent_records),
p AS (SELECT patent_id, unnest(applications, recursive := true) FROM patent_records),
ends AS (
  SELECT 'mag_references' AS edge_table, 'paper_id' AS edge_column, 'paper' AS vertex, paper_id::VARCHAR AS id FROM mag_references
  UNION ALL SELECT 'mag_references', 'paper_reference_id', 'paper', paper_reference_id::VARCHAR FROM mag_references
  UNION ALL SELECT 'mag_paper_authors', 'paper_id', 'paper', paper_id::VARCHAR FROM mag_paper_authors
  UNION ALL SELECT 'mag_paper_fields', 'paper_id', 'paper', paper_id::VARCHAR FROM mag_paper_fields
  UNION ALL SELECT 'mag_paper_fields', 'field_of_study_id', 'field', field_of_study_id::VARCHAR FROM mag_paper_fields
  UNION ALL SELECT 'mag_field_children', 'field_of_study_id', 'field', field_of_study_id::VARCHAR FROM mag_field_children
  UNION ALL SELECT 'mag_field_children', 'child_field_of_study_id', 'field', child_field_of_study_id::VARCHAR FROM mag_field_children
  UNION ALL SELECT 'patent_citations', 'patent_id', 'patent', patent_id FROM patent_citations
  UNION ALL SELECT 'patent_citations', 'citation_patent_id', 'patent', citation_patent_id FROM patent_citations
  UNION ALL SELECT 'patent_inventors', 'patent_id', 'patent', patent_id FROM patent_inventors
  UNION ALL SELECT 'patent_inventors', 'location_id', 'location', location_id FROM patent_inventors
  UNION ALL SELECT 'patent_cpc', 'patent_id', 'patent', patent_id FROM patent_cpc
  UNION ALL SELECT 'assignees', 'patent_id', 'patent', patent_id FROM a
  UNION ALL SELECT 'assignees', 'location_id', 'location', location_id FROM a
  UNION ALL SELECT 'attorneys', 'patent_id', 'patent', patent_id FROM t
  UNION ALL SELECT 'gov_orgs', 'patent_id', 'patent', patent_id FROM g
  UNION ALL SELECT 'applications', 'patent_id', 'patent', patent_id FROM p
), vertices AS (
  SELECT DISTINCT 'paper' AS vertex, paper_id::VARCHAR AS id, true AS known FROM mag_papers
  UNION ALL SELECT DISTINCT 'field', field_of_study_id::VARCHAR, true FROM mag_fields
  UNION ALL SELECT DISTINCT 'patent', patent_id, true FROM patents
  UNION ALL SELECT DISTINCT 'location', location_id, true FROM patent_locations
)
SELECT edge_table, edge_column, count(*) AS edge_rows, count(*) FILTER (id IS NOT NULL AND known IS NULL) AS orphan_rows,
  count(DISTINCT id) FILTER (known IS NULL) AS orphan_ids
FROM ends LEFT JOIN vertices USING (vertex, id) GROUP BY ALL
