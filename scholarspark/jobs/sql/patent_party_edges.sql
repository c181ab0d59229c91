WITH a AS (SELECT patent_id, unnest(assignees, recursive := true) FROM patent_records),
t AS (SELECT patent_id, unnest(attorneys, recursive := true) FROM patent_records),
p AS (SELECT patent_id, unnest(applications, recursive := true) FROM patent_records),
g AS (SELECT patent_id, unnest(gov_orgs, recursive := true) FROM patent_records)
SELECT * FROM (
  SELECT 'assigned_to' AS label, patent_id AS from_id, assignee_id AS to_id FROM a
  UNION ALL SELECT 'assignee_located_in', location_id, assignee_id FROM a
  UNION ALL SELECT 'attorney_of', patent_id, attorney_id FROM t
  UNION ALL SELECT 'becomes', application_id, patent_id FROM p
  UNION ALL SELECT DISTINCT 'interested_in', patent_id, gi_organization_id::VARCHAR FROM g WHERE patent_id IN (SELECT patent_id FROM patents)
) WHERE from_id IS NOT NULL AND to_id IS NOT NULL
