-- DOI crosswalk between papers and index records.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
),
d AS (
  SELECT UID, [x for x in r.dynamic_data.cluster_related.identifiers.identifier if x._type = 'doi'][1]._value AS doi,
    r.static_data.summary.pub_info._pubyear AS year,
    [t for t in r.static_data.summary.titles.title if t._type = 'source'][1]._VALUE AS journal
  FROM u
)
SELECT p.paper_id AS MAGID, d.doi, p.journal_id AS MJid, d.UID AS WoSID, d.year AS Year, d.journal AS WoSjournal
FROM mag_papers p JOIN d ON p.doi = d.doi WHERE d.doi IS NOT NULL AND d.doi <> 'null'
