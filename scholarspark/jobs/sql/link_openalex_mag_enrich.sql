-- Academic-graph attributes on each work row.
SELECT string_split(w.id, '.org/')[-1] AS openalex_work_id, w.ids.mag AS mag_id, p.year AS mag_year,
  p.journal_id AS mag_journal_id, p.citation_count AS mag_citation_count
FROM openalex_works w LEFT JOIN mag_papers p ON p.paper_id = w.ids.mag
