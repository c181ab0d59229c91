-- For every paper, the distinct papers it cites.
SELECT r.paper_id AS seed, r.paper_reference_id AS cited, count(*) AS edges
FROM mag_references r WHERE r.paper_id IN (SELECT paper_id FROM mag_papers)
GROUP BY ALL
