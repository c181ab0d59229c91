WITH a AS (SELECT patent_id, unnest(assignees, recursive := true) FROM patent_records)
SELECT DISTINCT l.location_id, l.assignee_id, p.patent_id, p.patent_title, p.patent_date
FROM a AS l JOIN a AS o USING (assignee_id) JOIN patents p ON p.patent_id = o.patent_id
WHERE l.location_id IN (SELECT location_id FROM patent_locations WHERE state_fips = '18')
