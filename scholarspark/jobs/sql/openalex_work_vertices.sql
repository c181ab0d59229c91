-- Work vertices with cleaned title and rebuilt, cleaned abstract.
WITH e AS (
  SELECT row_number() OVER () AS rid, * FROM openalex_works
),
pairs AS (
  SELECT rid, k.i AS idx, k.key AS token, unnest(k.value) AS pos
  FROM (SELECT rid, unnest(list_transform(map_entries(abstract_inverted_index), lambda x, i: {'i': i, 'key': x.key, 'value': x.value})) AS k FROM e)
),
kept AS (SELECT rid, pos, arg_max(token, idx) AS token FROM pairs WHERE pos IS NOT NULL GROUP BY rid, pos),
t AS (SELECT rid, string_agg(token, ' ' ORDER BY pos) AS abstract FROM kept GROUP BY rid)
SELECT string_split(e.id, '.org/')[-1] AS openalex_work_id, e.doi, e.ids.mag AS mag_id, e.ids.pmid AS pmid,
  e.cited_by_count, e.created_date, e.updated_date, e.publication_date, lower(e.display_name) AS publication_name,
  regexp_replace(replace(replace(replace(replace(e.title, chr(10), ''), chr(13), ''), chr(8), ''), chr(9), ' '),
                 '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS title,
  e.open_access.is_oa AS is_oa, e.open_access.oa_status AS oa_status, e.open_access.oa_url AS oa_url,
  e.type, e.is_retracted, e.is_paratext, e.cited_by_api_url,
  regexp_replace(replace(replace(replace(replace(
      CASE WHEN e.abstract_inverted_index IS NULL THEN NULL ELSE coalesce(t.abstract, '') END,
      chr(10), ''), chr(13), ''), chr(8), ''), chr(9), ' '),
    '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS abstract
FROM e LEFT JOIN t ON t.rid = e.rid
