-- Per known patent: citations from known patents, distinct citers and their year span.
WITH k AS (SELECT patent_id, CAST(year(try_strptime(patent_date, '%Y-%m-%d')) AS INTEGER) AS year FROM patents),
e AS (
  SELECT c.citation_patent_id AS dst, c.patent_id AS src, k.year FROM patent_citations c
  JOIN k ON k.patent_id = c.patent_id
  WHERE c.citation_patent_id IN (SELECT patent_id FROM patents)
),
agg AS (
  SELECT dst, count(*) AS citations, count(DISTINCT src) AS citing_patents, min(year) AS first_citing_year,
         max(year) AS last_citing_year
  FROM e GROUP BY dst
)
SELECT k.patent_id, coalesce(agg.citations, 0) AS citations, coalesce(agg.citing_patents, 0) AS citing_patents,
  agg.first_citing_year, agg.last_citing_year
FROM k LEFT JOIN agg ON agg.dst = k.patent_id
