-- Distinct citations whose both ends are known patents.
SELECT DISTINCT patent_id, citation_patent_id FROM patent_citations
WHERE patent_id IN (SELECT patent_id FROM patents) AND citation_patent_id IN (SELECT patent_id FROM patents)
