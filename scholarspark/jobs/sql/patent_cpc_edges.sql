-- Distinct (patent, class) links at every level for known patents.
SELECT DISTINCT patent_id, cpc_id FROM (
  SELECT patent_id, unnest([cpc_section, cpc_class, cpc_subclass, cpc_group]) AS cpc_id FROM patent_cpc
  WHERE patent_id IN (SELECT patent_id FROM patents)
) WHERE cpc_id IS NOT NULL
