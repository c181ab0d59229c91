-- Index citations restated in academic-graph ids.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
),
d AS (
  SELECT UID, [x for x in r.dynamic_data.cluster_related.identifiers.identifier if x._type = 'doi'][1]._value AS doi FROM u
),
x AS (SELECT d.UID, p.paper_id FROM mag_papers p JOIN d ON p.doi = d.doi WHERE d.doi IS NOT NULL AND d.doi <> 'null'),
e AS (
  SELECT UID AS citing, r.static_data.summary.pub_info._pubyear AS y,
    unnest(r.static_data.fullrecord_metadata.references.reference).uid AS cited FROM u
)
SELECT e.citing AS citingWoS, a.paper_id AS citingMAG, e.cited AS citedWoS, b.paper_id AS citedMAG, e.y AS citingYear
FROM e JOIN x a ON a.UID = e.citing JOIN x b ON b.UID = e.cited
WHERE contains(e.cited, 'WOS:') AND NOT contains(e.cited, '.')
