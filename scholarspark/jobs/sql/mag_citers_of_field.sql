-- Per field: distinct citing papers and field-paper-citation paths (0 when none).
WITH p AS (
  SELECT f.field_of_study_id, r.paper_id AS citer
  FROM mag_paper_fields f JOIN mag_references r ON r.paper_reference_id = f.paper_id
)
SELECT m.field_of_study_id, count(DISTINCT p.citer) AS citers, count(p.citer) AS paths
FROM (SELECT DISTINCT field_of_study_id FROM mag_fields) m LEFT JOIN p ON p.field_of_study_id = m.field_of_study_id
GROUP BY m.field_of_study_id
