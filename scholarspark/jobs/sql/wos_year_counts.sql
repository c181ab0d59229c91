-- Distinct records per publication year.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
)
SELECT r.static_data.summary.pub_info._pubyear AS year, count(*) AS records FROM u GROUP BY 1
