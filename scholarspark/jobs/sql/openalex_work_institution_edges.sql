-- Work -> institution edges through authorships.
SELECT string_split(id, '.org/')[-1] AS openalex_work_id, string_split(i.id, '.org/')[-1] AS openalex_institution_id
FROM (SELECT id, unnest(a.institutions) AS i FROM (SELECT id, unnest(authorships) AS a FROM openalex_works))
