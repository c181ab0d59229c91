-- Per UID: resolved reference rows pointing at it and distinct citing records.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
),
e AS (
  SELECT UID AS citing, unnest(r.static_data.fullrecord_metadata.references.reference).uid AS cited FROM u
),
c AS (
  SELECT cited, count(*) AS citations, count(DISTINCT citing) AS citing_records FROM e
  WHERE contains(cited, 'WOS:') AND NOT contains(cited, '.') GROUP BY cited
)
SELECT u.UID, coalesce(c.citations, 0) AS citations, coalesce(c.citing_records, 0) AS citing_records
FROM u LEFT JOIN c ON c.cited = u.UID
