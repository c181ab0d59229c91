-- Authors of every paper with the stored name (smallest text on conflict).
SELECT paper_id AS seed, author_id, author_sequence_number, min(original_author) AS original_author
FROM mag_paper_authors WHERE paper_id IN (SELECT paper_id FROM mag_papers)
GROUP BY ALL
