-- Classification vertices at four levels.
SELECT DISTINCT cpc_id, level, cpc_id AS label FROM (
  SELECT cpc_section AS cpc_id, 'section' AS level FROM patent_cpc
  UNION ALL SELECT cpc_class, 'subsection' FROM patent_cpc
  UNION ALL SELECT cpc_subclass, 'group' FROM patent_cpc
  UNION ALL SELECT cpc_group, 'subgroup' FROM patent_cpc
) WHERE cpc_id IS NOT NULL
