-- Headings, subheadings and the first traditional and extended subjects.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
),
c AS (SELECT UID, r.static_data.fullrecord_metadata.category_info AS c FROM u)
SELECT UID,
  CASE WHEN len(c.headings.heading) > 0 THEN array_to_string(c.headings.heading, '; ') END AS headings,
  CASE WHEN len(c.subheadings.subheading) > 0 THEN array_to_string(c.subheadings.subheading, '; ') END AS subheadings,
  [s for s in c.subjects.subject if s._ascatype = 'traditional'][1]._VALUE AS WC,
  [s for s in c.subjects.subject if s._ascatype = 'extended'][1]._VALUE AS SC
FROM c
