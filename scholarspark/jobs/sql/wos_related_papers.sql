WITH cited AS (
  SELECT DISTINCT UID AS citing, r.uid AS cited FROM (SELECT UID, unnest(static_data.fullrecord_metadata.references.reference) AS r FROM wos_records)
  WHERE contains(r.uid, 'WOS:') AND NOT contains(r.uid, '.')
), sizes AS (SELECT cited, count(*) AS n FROM cited GROUP BY cited),
pairs AS (SELECT a.cited AS paper_id, b.cited AS related_id, count(*) AS cocitations FROM cited a JOIN cited b ON a.citing = b.citing AND a.cited <> b.cited GROUP BY ALL),
alike AS (SELECT p.*, cocitations / (x.n + y.n - cocitations) AS similarity FROM pairs p JOIN sizes x ON x.cited = paper_id JOIN sizes y ON y.cited = related_id)
SELECT paper_id, (row_number() OVER (PARTITION BY paper_id ORDER BY similarity DESC, cocitations DESC, related_id))::INT AS rank, related_id, cocitations, similarity
FROM alike QUALIFY rank <= 10
