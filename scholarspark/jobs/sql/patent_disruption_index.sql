WITH p AS (SELECT patent_id, try_cast(patent_date AS DATE) AS day FROM patents),
e AS (
  SELECT DISTINCT c.patent_id AS citing, c.citation_patent_id AS cited FROM patent_citations c
  WHERE citing <> cited AND citing IN (SELECT patent_id FROM patents) AND cited IN (SELECT patent_id FROM patents)
), direct AS (SELECT a.patent_id, b.patent_id AS later FROM e JOIN p a ON a.patent_id = cited JOIN p b ON b.patent_id = citing WHERE b.day > a.day),
through AS (
  SELECT DISTINCT a.patent_id, b.patent_id AS later FROM e x JOIN e y ON x.cited = y.cited JOIN p a ON a.patent_id = x.citing JOIN p b ON b.patent_id = y.citing WHERE b.day > a.day
), counts AS (
  SELECT patent_id, count(*) FILTER (t.later IS NULL) AS patent_only, count(*) FILTER (t.later IS NOT NULL AND d.later IS NOT NULL) AS with_sources,
    count(*) FILTER (d.later IS NULL) AS sources_only
  FROM direct d FULL JOIN through t USING (patent_id, later) GROUP BY patent_id
)
SELECT patent_id, coalesce(patent_only, 0) AS patent_only, coalesce(with_sources, 0) AS with_sources, coalesce(sources_only, 0) AS sources_only,
  (coalesce(patent_only, 0) - coalesce(with_sources, 0)) / nullif(coalesce(patent_only, 0) + coalesce(with_sources, 0) + coalesce(sources_only, 0), 0) AS disruption
FROM patents LEFT JOIN counts USING (patent_id)
