-- Bare PubMed id, UID and cited years of index records with a PubMed id.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
),
p AS (
  SELECT UID, [x for x in r.dynamic_data.cluster_related.identifiers.identifier if x._type = 'pmid'][1]._value AS pmid FROM u
),
e AS (
  SELECT r.static_data.summary.pub_info._pubyear AS y,
         unnest(r.static_data.fullrecord_metadata.references.reference).uid AS cited
  FROM u
),
h AS (
  SELECT cited, string_agg(CAST(y AS VARCHAR), '|' ORDER BY y) AS years FROM e
  WHERE y IS NOT NULL AND contains(cited, 'WOS:') AND NOT contains(cited, '.') GROUP BY cited
)
SELECT substring(p.pmid, 9, 20) AS PID, p.UID, coalesce(h.years, '') AS citedYears
FROM p LEFT JOIN h ON h.cited = p.UID WHERE p.pmid IS NOT NULL
