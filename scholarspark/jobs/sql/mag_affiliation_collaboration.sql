WITH places AS (SELECT DISTINCT paper_id, affiliation_id FROM mag_paper_authors WHERE affiliation_id IS NOT NULL)
SELECT a.affiliation_id AS affiliation_a, b.affiliation_id AS affiliation_b, count(*) AS papers
FROM places a JOIN places b ON a.paper_id = b.paper_id AND a.affiliation_id < b.affiliation_id
GROUP BY ALL
