WITH cited AS (
  SELECT DISTINCT patent_id, citation_document_number, citation_document_number[3:4] || '/' || citation_document_number[11:16] AS application_id
  FROM (SELECT patent_id, unnest(application_citations, recursive := true) FROM patent_records)
  WHERE regexp_full_match(citation_document_number, '[0-9]{4}/[0-9]{11}')
), granted AS (
  SELECT DISTINCT application_id, patent_id AS cited_patent_id FROM (SELECT patent_id, unnest(applications, recursive := true) FROM patent_records)
)
SELECT patent_id, citation_document_number, application_id, cited_patent_id FROM cited JOIN granted USING (application_id)
