-- Authors of papers whose title matches '%belbra%', with their matching-paper counts.
WITH pairs AS (
  SELECT DISTINCT a.paper_id, a.author_id FROM mag_paper_authors a
  JOIN mag_papers p ON p.paper_id = a.paper_id WHERE p.paper_title LIKE '%belbra%'
)
SELECT paper_id, author_id, count(*) OVER (PARTITION BY author_id) AS papers FROM pairs
