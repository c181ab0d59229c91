-- First abstract paragraph with quotes and backslashes deleted and tabs made spaces.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
)
SELECT UID,
       replace(replace(replace(p[1], '"', ''), '\', ''), chr(9), ' ') AS abstract,
       CAST(coalesce(len(p), 0) AS INTEGER) AS n_paragraphs
FROM (SELECT UID, r.static_data.fullrecord_metadata.abstracts.abstract.abstract_text.p AS p FROM u)
