-- The 20 papers cited by the most reference rows, ties by id.
WITH c AS (
  SELECT paper_reference_id AS paper_id, count(*) AS citations FROM mag_references GROUP BY 1
  ORDER BY citations DESC, paper_id LIMIT 20
)
SELECT c.paper_id, c.citations, p.year,
       CAST(row_number() OVER (ORDER BY c.citations DESC, c.paper_id) AS INTEGER) AS rank
FROM c LEFT JOIN mag_papers p ON p.paper_id = c.paper_id
