-- Typed, cleaned field-of-study vertices.
SELECT field_of_study_id AS fieldOfStudyId, rank, normalized_name AS normalizedName,
  replace(replace(display_name, '"', ''), '\', '') AS displayName, main_type AS mainType, level,
  paper_count AS paperCount, paper_family_count AS paperFamilyCount, citation_count AS citationCount,
  CAST(try_strptime(created_date, '%Y-%m-%d') AS DATE) AS createdDate
FROM mag_fields
