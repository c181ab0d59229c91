-- Author names whose trigram Jaccard similarity to a query name is at least 0.4.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
),
names AS (
  SELECT DISTINCT UID, n.full_name AS full_name
  FROM (SELECT UID, unnest(r.static_data.summary.names.name) AS n FROM u)
  WHERE n.full_name IS NOT NULL
),
queries AS (SELECT unnest(['Rinselvelost, Dreren', 'Taix, Hemcor', 'Lotas, Zota']) AS query),
norm AS (
  SELECT UID, full_name AS k, lower(trim(regexp_replace(full_name, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ')) AS s FROM names
),
qnorm AS (
  SELECT query AS k, lower(trim(regexp_replace(query, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ')) AS s FROM queries
),
ng AS (
  SELECT UID, k, CASE WHEN length(s) < 3 THEN [s] ELSE list_distinct([substring(s, i, 3) for i in range(1, length(s) - 1)]) END AS g FROM norm
),
qg AS (
  SELECT k, CASE WHEN length(s) < 3 THEN [s] ELSE list_distinct([substring(s, i, 3) for i in range(1, length(s) - 1)]) END AS g FROM qnorm
),
scored AS (
  SELECT qg.k AS query, ng.UID, ng.k AS full_name,
         CAST(len(list_intersect(qg.g, ng.g)) AS DOUBLE) / (len(qg.g) + len(ng.g) - len(list_intersect(qg.g, ng.g))) AS score
  FROM qg CROSS JOIN ng
)
SELECT query, UID, full_name, score FROM scored WHERE score >= 0.4
