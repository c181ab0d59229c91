-- Distinct records per document-type list rendered with '; '.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
)
SELECT CASE WHEN len(d) > 0 THEN array_to_string(d, '; ') END AS doctypes, count(*) AS records
FROM (SELECT UID, r.static_data.summary.doctypes.doctype AS d FROM u)
GROUP BY 1
