-- Records whose pooled tokens include both 'bel' and 'belbra'.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
),
f AS (
  SELECT UID, [t for t in r.static_data.summary.titles.title if t._type = 'item'][1]._VALUE AS text FROM u
  UNION ALL
  SELECT UID, array_to_string(r.static_data.fullrecord_metadata.abstracts.abstract.abstract_text.p, ' ') FROM u
  UNION ALL
  SELECT UID, [t for t in r.static_data.summary.titles.title if t._type = 'source'][1]._VALUE FROM u
),
t AS (SELECT UID, lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+'))) AS token FROM f WHERE text IS NOT NULL)
SELECT UID, count(*) AS hits FROM t WHERE token IN ('bel', 'belbra')
GROUP BY UID HAVING count(DISTINCT token) = 2
