WITH cited AS (
  SELECT p.paper_id, p.year, count(DISTINCT r.paper_id) AS citations
  FROM mag_papers p LEFT JOIN mag_references r ON r.paper_reference_id = p.paper_id
  WHERE p.year IS NOT NULL GROUP BY ALL
), tagged AS (
  SELECT DISTINCT c.paper_id, c.year, c.citations, f.field_of_study_id FROM cited c JOIN mag_paper_fields f USING (paper_id)
), means AS (SELECT field_of_study_id, year, avg(citations) AS mean FROM tagged GROUP BY ALL),
scores AS (
  SELECT paper_id, citations, avg(CASE WHEN mean > 0 THEN citations / mean ELSE 0 END) AS score
  FROM tagged JOIN means USING (field_of_study_id, year) GROUP BY ALL
)
SELECT affiliation_id, count(*) AS papers, sum(citations)::BIGINT AS citations, avg(score) AS mean_score
FROM (SELECT DISTINCT affiliation_id, paper_id FROM mag_paper_authors WHERE affiliation_id IS NOT NULL) JOIN scores USING (paper_id)
GROUP BY ALL
