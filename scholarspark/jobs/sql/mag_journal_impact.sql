WITH items AS (
  SELECT journal_id, year + k AS year, count(*) AS items
  FROM mag_papers, (VALUES (1), (2)) AS after(k)
  WHERE journal_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL
), pairs AS (SELECT DISTINCT paper_id, paper_reference_id FROM mag_references),
citations AS (
  SELECT cited.journal_id, citing.year, count(*) AS citations
  FROM pairs p JOIN mag_papers citing ON citing.paper_id = p.paper_id JOIN mag_papers cited ON cited.paper_id = p.paper_reference_id
  WHERE citing.year - cited.year IN (1, 2) GROUP BY ALL
)
SELECT journal_id, year, items, coalesce(citations, 0) AS citations, coalesce(citations, 0) / items AS impact_factor
FROM items LEFT JOIN citations USING (journal_id, year)
WHERE year <= (SELECT max(year) FROM mag_papers)
