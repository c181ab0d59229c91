-- PubMed-to-PubMed citations through DOI-matched index records.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
),
d AS (
  SELECT UID, [x for x in r.dynamic_data.cluster_related.identifiers.identifier if x._type = 'doi'][1]._value AS doi,
    r.static_data.summary.pub_info._pubyear AS year FROM u
),
w AS (
  SELECT string_split(doi, '.org/')[-1] AS wdoi, string_split(ids.pmid, '.org/')[-1] AS pmid FROM openalex_works
  WHERE doi IS NOT NULL AND ids.pmid IS NOT NULL
),
m AS (SELECT d.UID, w.pmid, d.doi, d.year FROM w JOIN d ON d.doi = w.wdoi),
e AS (SELECT UID AS citing, unnest(r.static_data.fullrecord_metadata.references.reference).uid AS cited FROM u)
SELECT e.citing AS citingWoS, a.pmid AS citingPMID, a.doi AS citingDOI, a.year AS citingYear,
  e.cited, b.UID AS citedWoS, b.pmid AS citedPMID, b.doi AS citedDOI, b.year AS citedYear
FROM e JOIN m a ON a.UID = e.citing JOIN m b ON b.UID = e.cited
WHERE contains(e.cited, 'WOS:') AND NOT contains(e.cited, '.')
