-- Work -> author edges, one per authorship element.
SELECT string_split(id, '.org/')[-1] AS openalex_work_id, string_split(a.author.id, '.org/')[-1] AS openalex_author_id
FROM (SELECT id, unnest(authorships) AS a FROM openalex_works)
