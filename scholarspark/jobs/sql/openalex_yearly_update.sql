WITH ranked AS (
  SELECT id, try_cast(publication_date AS DATE) AS day, updated_date, cited_by_count, coalesce(updated_date >= '2022-12-25', false) AS new,
    row_number() OVER (PARTITION BY id, coalesce(updated_date >= '2022-12-25', false) ORDER BY updated_date DESC NULLS LAST, cited_by_count DESC NULLS LAST, title NULLS LAST) AS k
  FROM openalex_works
), latest AS (SELECT *, year(day)::INT AS year FROM ranked WHERE k = 1),
touched AS (
  SELECT DISTINCT year FROM latest WHERE new UNION SELECT DISTINCT year FROM latest WHERE NOT new AND id IN (SELECT id FROM latest WHERE new)
)
SELECT id, year, updated_date, cited_by_count, EXISTS (FROM touched t WHERE t.year IS NOT DISTINCT FROM l.year) AS rewritten
FROM latest l WHERE new OR id NOT IN (SELECT id FROM latest WHERE new)
