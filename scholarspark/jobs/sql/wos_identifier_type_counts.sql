-- Identifier entries and distinct records per identifier type.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
)
SELECT x._type AS id_type, count(*) AS entries, count(DISTINCT UID) AS records
FROM (SELECT UID, unnest(r.dynamic_data.cluster_related.identifiers.identifier) AS x FROM u)
GROUP BY 1
