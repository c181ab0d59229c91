-- Numbered contributor names, ids and ORCIDs, and address-linked e-mails.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
),
c AS (
  SELECT UID,
         [x.name for x in r.static_data.contributors.contributor] AS c,
         flatten([a.names.name for a in r.static_data.fullrecord_metadata.addresses.address_name]) AS e
  FROM u
)
SELECT UID,
  CASE WHEN len(c) > 0 THEN array_to_string(list_sort([CASE WHEN x.full_name IS NULL THEN CAST(x._seq_no AS VARCHAR) ELSE x.full_name || ' ' || CAST(x._seq_no AS VARCHAR) END for x in c]), '| ') END AS names,
  CASE WHEN len(c) > 0 THEN array_to_string(list_sort([CASE WHEN x._r_id IS NULL THEN CAST(x._seq_no AS VARCHAR) ELSE x._r_id || ' ' || CAST(x._seq_no AS VARCHAR) END for x in c]), '| ') END AS rids,
  CASE WHEN len(c) > 0 THEN array_to_string(list_sort([CASE WHEN x._orcid_id IS NULL THEN CAST(x._seq_no AS VARCHAR) ELSE x._orcid_id || ' ' || CAST(x._seq_no AS VARCHAR) END for x in c]), '| ') END AS orcids,
  CASE WHEN len(e) > 0 THEN array_to_string(list_sort([CASE WHEN x.email_addr IS NULL THEN CAST(x._seq_no AS VARCHAR) ELSE x.email_addr || ' ' || CAST(x._seq_no AS VARCHAR) END for x in e]), '| ') END AS emails
FROM c
