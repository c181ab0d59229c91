-- DOIs present in both corpora with their row counts.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
),
d AS (
  SELECT UID, [x for x in r.dynamic_data.cluster_related.identifiers.identifier if x._type = 'doi'][1]._value AS doi FROM u
),
w AS (SELECT string_split(doi, '.org/')[-1] AS doi, count(*) AS works FROM openalex_works WHERE doi IS NOT NULL GROUP BY 1),
r AS (SELECT doi, count(DISTINCT UID) AS records FROM d WHERE doi IS NOT NULL GROUP BY 1)
SELECT w.doi, w.works, r.records FROM w JOIN r ON r.doi = w.doi
