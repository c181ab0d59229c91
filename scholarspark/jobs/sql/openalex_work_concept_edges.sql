-- Work -> concept edges with scores.
SELECT string_split(id, '.org/')[-1] AS openalex_work_id,
       string_split(c.id, '.org/')[-1] AS openalex_concept_id, c.score AS score
FROM (SELECT id, unnest(concepts) AS c FROM openalex_works)
