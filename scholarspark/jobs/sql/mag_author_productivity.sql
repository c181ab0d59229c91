-- Per author: distinct papers, first and last year, summed citation counts.
WITH pairs AS (SELECT DISTINCT author_id, paper_id FROM mag_paper_authors)
SELECT pairs.author_id, count(*) AS papers, min(p.year) AS first_year, max(p.year) AS last_year,
  CAST(coalesce(sum(p.citation_count), 0) AS BIGINT) AS citations
FROM pairs LEFT JOIN mag_papers p ON p.paper_id = pairs.paper_id
GROUP BY pairs.author_id
