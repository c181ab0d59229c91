-- The field named 'computer science' and every field below it, with shortest depth.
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
sub AS (SELECT root_id, f AS field_of_study_id, min(d) AS depth FROM tree GROUP BY ALL)
SELECT root_id, field_of_study_id, CAST(depth AS INTEGER) AS depth FROM sub
