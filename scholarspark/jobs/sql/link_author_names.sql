WITH spelled AS (
  SELECT DISTINCT split_part(id, '.org/', -1) AS openalex_author_id, unnest(list_concat([display_name], coalesce(display_name_alternatives, []))) AS spelling FROM openalex_authors
), written AS (
  SELECT full_name, count(DISTINCT UID) AS records FROM (SELECT UID, unnest(static_data.summary.names.name, recursive := true) FROM wos_records) WHERE full_name IS NOT NULL GROUP BY full_name
), plain AS (
  SELECT spelling AS raw, trim(regexp_replace(lower(spelling), '[\s\p{Z}\x{85}\x0B]+', ' ', 'g')) AS name FROM (SELECT spelling FROM spelled UNION SELECT full_name FROM written)
), grams AS (
  SELECT raw, list_distinct(CASE WHEN length(name) < 3 THEN [name] ELSE list_transform(range(1, length(name) - 1), lambda i: substring(name, i, 3)) END) AS g FROM plain WHERE name <> ''
), pairs AS (
  SELECT s.openalex_author_id, w.full_name, w.records, len(list_intersect(a.g, b.g)) AS common, len(a.g) + len(b.g) AS total
  FROM spelled s JOIN grams a ON a.raw = s.spelling, written w JOIN grams b ON b.raw = w.full_name
)
SELECT openalex_author_id, full_name, max(common / (total - common)) AS score, any_value(records) AS records
FROM pairs WHERE common / (total - common) >= 0.7 GROUP BY openalex_author_id, full_name
