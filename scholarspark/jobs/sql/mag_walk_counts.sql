-- Inward walks of exactly 3 edges from the 3 most-cited papers, with multiplicity.
WITH seeds AS (
  SELECT paper_reference_id AS seed FROM mag_references
  GROUP BY paper_reference_id ORDER BY count(*) DESC, paper_reference_id LIMIT 3
),
h1 AS (SELECT s.seed, r.paper_id AS v, count(*) AS n FROM seeds s JOIN mag_references r ON r.paper_reference_id = s.seed GROUP BY ALL),
h2 AS (SELECT h.seed, r.paper_id AS v, sum(h.n) AS n FROM h1 h JOIN mag_references r ON r.paper_reference_id = h.v GROUP BY ALL),
h3 AS (SELECT h.seed, r.paper_id AS v, sum(h.n) AS n FROM h2 h JOIN mag_references r ON r.paper_reference_id = h.v GROUP BY ALL)
SELECT seed, v AS paper_id, CAST(n AS BIGINT) AS walks FROM h3
