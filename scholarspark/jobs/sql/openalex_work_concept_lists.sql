-- Pipe-wrapped concept id list per work row.
SELECT string_split(id, '.org/')[-1] AS openalex_work_id,
  CASE WHEN len([x for x in concepts if x.id IS NOT NULL]) > 0
       THEN '|' || array_to_string([string_split(x.id, '.org/')[-1] for x in concepts if x.id IS NOT NULL], '|') || '|' END AS concept_ids
FROM openalex_works
