-- Page range text and page count.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
)
SELECT UID,
  coalesce(r.static_data.summary.pub_info.page._begin || '-' || r.static_data.summary.pub_info.page._end, '') AS pages,
  r.static_data.summary.pub_info.page._page_count AS page_count
FROM u
