-- Location -> inventor -> patent paths with their counts.
SELECT l.location_id, l.inventor_id, p.patent_id, count(*) AS paths
FROM patent_inventors l JOIN patent_inventors p ON p.inventor_id = l.inventor_id
WHERE l.location_id IS NOT NULL GROUP BY ALL
