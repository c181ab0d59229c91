-- For every paper, its distinct citers and the reference rows behind each.
SELECT r.paper_reference_id AS seed, r.paper_id AS citer, count(*) AS edges
FROM mag_references r WHERE r.paper_reference_id IN (SELECT paper_id FROM mag_papers)
GROUP BY ALL
