-- Abstract rebuilt from the inverted index: by position, the later entry wins a clash.
WITH e AS (
  SELECT row_number() OVER () AS rid, id, abstract_inverted_index AS m FROM openalex_works
),
pairs AS (
  SELECT rid, k.i AS idx, k.key AS token, unnest(k.value) AS pos
  FROM (SELECT rid, unnest(list_transform(map_entries(m), lambda x, i: {'i': i, 'key': x.key, 'value': x.value})) AS k FROM e)
),
kept AS (
  SELECT rid, pos, arg_max(token, idx) AS token FROM pairs WHERE pos IS NOT NULL GROUP BY rid, pos
),
t AS (SELECT rid, string_agg(token, ' ' ORDER BY pos) AS abstract, count(*) AS n FROM kept GROUP BY rid)
SELECT e.id,
  CASE WHEN e.m IS NULL THEN NULL ELSE coalesce(t.abstract, '') END AS abstract,
  CASE WHEN e.m IS NULL THEN 0 ELSE CAST(coalesce(t.n, 0) AS INTEGER) END AS n_tokens
FROM e LEFT JOIN t ON t.rid = e.rid
