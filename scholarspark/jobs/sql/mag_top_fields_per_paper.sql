-- The 3 highest-scoring fields per paper (best score per field; nulls last; ties by field id).
WITH best AS (SELECT paper_id, field_of_study_id, max(score) AS score FROM mag_paper_fields GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY score DESC NULLS LAST, field_of_study_id) AS rank FROM best)
SELECT paper_id, field_of_study_id, score, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 3
