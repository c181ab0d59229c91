-- Work -> related work edges with bare ids.
SELECT string_split(id, '.org/')[-1] AS openalex_work_id, string_split(w, '.org/')[-1] AS related_work_id
FROM (SELECT id, unnest(related_works) AS w FROM openalex_works)
