-- Per journal and field: distinct papers and joined row pairs.
SELECT p.journal_id, f.field_of_study_id, count(DISTINCT p.paper_id) AS papers, count(*) AS paths
FROM mag_papers p JOIN mag_paper_fields f ON f.paper_id = p.paper_id
WHERE p.journal_id IS NOT NULL GROUP BY ALL
