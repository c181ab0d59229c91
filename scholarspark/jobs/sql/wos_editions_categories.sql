-- First edition, heading, subheading and subject, quotes and backslashes deleted.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
)
SELECT UID AS wosID,
  replace(replace(r.static_data.summary.EWUID.edition[1]._value, '"', ''), '\', '') AS Edition,
  replace(replace(r.static_data.fullrecord_metadata.category_info.headings.heading[1], '"', ''), '\', '') AS heading,
  replace(replace(r.static_data.fullrecord_metadata.category_info.subheadings.subheading[1], '"', ''), '\', '') AS subheading,
  replace(replace(r.static_data.fullrecord_metadata.category_info.subjects.subject[1]._VALUE, '"', ''), '\', '') AS subject
FROM u
