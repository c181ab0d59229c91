-- BFS levels 1..4 inward inside the 'data processing' sub-corpus from its 3 most-cited papers.
WITH RECURSIVE fields AS (SELECT * FROM mag_fields WHERE normalized_name = 'data processing'),
papers AS (SELECT paper_id FROM mag_papers WHERE paper_id IN (
  SELECT paper_id FROM mag_paper_fields WHERE field_of_study_id IN (SELECT field_of_study_id FROM fields))),
refs AS (SELECT * FROM mag_references WHERE paper_id IN (SELECT paper_id FROM papers)
         AND paper_reference_id IN (SELECT paper_id FROM papers)),
seeds AS (SELECT paper_reference_id AS seed FROM refs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 3),
adj AS (SELECT DISTINCT paper_reference_id AS f, paper_id AS t FROM refs),
walk(seed, v, d) AS (
  SELECT seed, seed, 0 FROM seeds
  UNION
  SELECT w.seed, a.t, w.d + 1 FROM walk w JOIN adj a ON a.f = w.v WHERE w.d < 4
)
SELECT seed, v AS paper_id, CAST(min(d) AS INTEGER) AS level FROM walk GROUP BY seed, v HAVING min(d) >= 1
