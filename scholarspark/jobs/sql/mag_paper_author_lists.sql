-- Per paper, authorship names ordered by sequence, name, author id; '' when none.
SELECT p.paper_id,
  coalesce((SELECT string_agg(a.original_author, '|' ORDER BY a.author_sequence_number, a.original_author, a.author_id)
            FROM mag_paper_authors a WHERE a.paper_id = p.paper_id), '') AS authors,
  (SELECT count(*) FROM mag_paper_authors a WHERE a.paper_id = p.paper_id) AS n_rows
FROM mag_papers p
