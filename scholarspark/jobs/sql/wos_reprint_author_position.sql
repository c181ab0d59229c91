-- Position of the first reprint author in _seq_no order, 0 if none.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
),
n AS (SELECT UID, r.static_data.summary.names.name AS n FROM u)
SELECT UID,
  CAST(coalesce(list_position(
    list_transform(list_sort(list_transform(n, lambda x, i: {'s': x._seq_no, 'i': i, 'r': coalesce(x._reprint = 'Y', false)})), lambda y: y.r),
    true), 0) AS INTEGER) AS reprint_position,
  CAST(coalesce(len(n), 0) AS INTEGER) AS n_authors
FROM n
