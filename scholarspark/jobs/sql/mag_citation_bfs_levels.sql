-- Shortest-path levels 1..4 following citations inward from the 3 most-cited papers.
WITH RECURSIVE seeds AS (
  SELECT paper_reference_id AS seed FROM mag_references
  GROUP BY paper_reference_id ORDER BY count(*) DESC, paper_reference_id LIMIT 3
),
adj AS (SELECT DISTINCT paper_reference_id AS f, paper_id AS t FROM mag_references),
walk(seed, v, d) AS (
  SELECT seed, seed, 0 FROM seeds
  UNION
  SELECT w.seed, a.t, w.d + 1 FROM walk w JOIN adj a ON a.f = w.v WHERE w.d < 4
)
SELECT seed, v AS paper_id, CAST(min(d) AS INTEGER) AS level FROM walk GROUP BY seed, v HAVING min(d) >= 1
