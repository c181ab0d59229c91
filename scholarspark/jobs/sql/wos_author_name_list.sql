-- Numbered author lists, each sorted as text on its own and joined with '| '.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
),
n AS (SELECT UID, r.static_data.summary.names.name AS n FROM u)
SELECT UID,
  CASE WHEN len(n) > 0 THEN array_to_string(list_sort([CASE WHEN x.full_name IS NULL THEN CAST(x._seq_no AS VARCHAR) ELSE x.full_name || ' ' || CAST(x._seq_no AS VARCHAR) END for x in n]), '| ') END AS authors,
  CASE WHEN len(n) > 0 THEN array_to_string(list_sort([CASE WHEN x.wos_standard IS NULL THEN CAST(x._seq_no AS VARCHAR) ELSE x.wos_standard || ' ' || CAST(x._seq_no AS VARCHAR) END for x in n]), '| ') END AS standard_names,
  CASE WHEN len(n) > 0 THEN array_to_string(list_sort([CASE WHEN x._r_id_tr IS NULL THEN CAST(x._seq_no AS VARCHAR) ELSE x._r_id_tr || ' ' || CAST(x._seq_no AS VARCHAR) END for x in n]), '| ') END AS rids,
  CASE WHEN len(n) > 0 THEN array_to_string(list_sort([CASE WHEN x._orcid_id_tr IS NULL THEN CAST(x._seq_no AS VARCHAR) ELSE x._orcid_id_tr || ' ' || CAST(x._seq_no AS VARCHAR) END for x in n]), '| ') END AS orcids,
  lower(CASE WHEN len(n) > 0 THEN array_to_string(list_sort([CASE WHEN x.wos_standard IS NULL THEN CAST(x._seq_no AS VARCHAR) ELSE x.wos_standard || ' ' || CAST(x._seq_no AS VARCHAR) END for x in n]), '| ') END) AS lc_standard_names
FROM n
