-- Per distinct UID, citing years of resolved references, ascending with repeats.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
),
e AS (
  SELECT r.static_data.summary.pub_info._pubyear AS y,
         unnest(r.static_data.fullrecord_metadata.references.reference).uid AS cited
  FROM u
),
h AS (
  SELECT cited, string_agg(CAST(y AS VARCHAR), '|' ORDER BY y) AS years
  FROM e
  WHERE y IS NOT NULL AND contains(cited, 'WOS:') AND NOT contains(cited, '.')
  GROUP BY cited
)
SELECT u.UID AS paper_id, coalesce(h.years, '') AS cited_years
FROM u LEFT JOIN h ON h.cited = u.UID
