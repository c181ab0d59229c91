-- Per identifier type, non-null values sorted as text and joined with '| '.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
),
i AS (SELECT UID, r.dynamic_data.cluster_related.identifiers.identifier AS ids FROM u)
SELECT UID,
  nullif(array_to_string(list_sort([x._value for x in ids if x._type = 'doi' AND x._value IS NOT NULL]), '| '), '') AS doi,
  nullif(array_to_string(list_sort([x._value for x in ids if x._type = 'issn' AND x._value IS NOT NULL]), '| '), '') AS issn,
  nullif(array_to_string(list_sort([x._value for x in ids if x._type = 'eissn' AND x._value IS NOT NULL]), '| '), '') AS eissn,
  nullif(array_to_string(list_sort([x._value for x in ids if x._type = 'isbn' AND x._value IS NOT NULL]), '| '), '') AS isbn,
  nullif(array_to_string(list_sort([x._value for x in ids if x._type = 'pmid' AND x._value IS NOT NULL]), '| '), '') AS pmid,
  nullif(array_to_string(list_sort([x._value for x in ids if x._type = 'art_no' AND x._value IS NOT NULL]), '| '), '') AS art_no
FROM i
