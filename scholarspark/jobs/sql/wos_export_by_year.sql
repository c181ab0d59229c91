-- Per UID, its year and first item title.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
)
SELECT UID, r.static_data.summary.pub_info._pubyear AS year,
  [t for t in r.static_data.summary.titles.title if t._type = 'item'][1]._VALUE AS title
FROM u
