-- First abstract paragraphs of 32766 UTF-8 bytes or more.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
),
a AS (SELECT UID, r.static_data.fullrecord_metadata.abstracts.abstract.abstract_text.p[1] AS a FROM u)
SELECT UID, CAST(strlen(a) AS INTEGER) AS bytes, CAST(length(a) AS INTEGER) AS chars
FROM a WHERE strlen(a) >= 32766
