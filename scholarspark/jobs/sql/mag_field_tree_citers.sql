-- Papers of the 'computer science' subtree and the papers citing them.
WITH RECURSIVE roots AS (
  SELECT field_of_study_id AS root_id FROM mag_fields
  WHERE lower(regexp_replace(normalized_name, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) = 'computer science'
),
tree(root_id, f, d) AS (
  SELECT root_id, root_id, 0 FROM roots
  UNION
  SELECT t.root_id, c.child_field_of_study_id, t.d + 1 FROM tree t
  JOIN mag_field_children c ON c.field_of_study_id = t.f WHERE t.d < 50
),
sub AS (SELECT root_id, f AS field_of_study_id, min(d) AS depth FROM tree GROUP BY ALL),
papers AS (SELECT DISTINCT s.root_id, pf.paper_id FROM sub s JOIN mag_paper_fields pf ON pf.field_of_study_id = s.field_of_study_id),
cites AS (SELECT p.root_id, r.paper_id AS citer FROM papers p JOIN mag_references r ON r.paper_reference_id = p.paper_id)
SELECT s.root_id,
  count(DISTINCT s.field_of_study_id) AS fields,
  (SELECT count(*) FROM papers p WHERE p.root_id = s.root_id) AS papers,
  (SELECT count(DISTINCT citer) FROM cites c WHERE c.root_id = s.root_id) AS citers,
  (SELECT count(*) FROM cites c WHERE c.root_id = s.root_id) AS citations
FROM sub s GROUP BY s.root_id
