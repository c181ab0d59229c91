-- Open-access flag and the '| '-joined open-access types.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
)
SELECT UID, r.dynamic_data.ic_related.oases._is_OA AS isOpenAccess,
  coalesce(array_to_string([o._type for o in r.dynamic_data.ic_related.oases.oas], '| '), '') AS openAccessType
FROM u
