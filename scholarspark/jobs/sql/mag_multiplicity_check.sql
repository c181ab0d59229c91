-- Sources with more than one target on a many-to-one label.
SELECT 'published_in' AS "check", paper_id AS src, CAST(NULL AS INTEGER) AS slot, count(DISTINCT journal_id) AS targets
FROM mag_papers WHERE journal_id IS NOT NULL GROUP BY paper_id HAVING count(DISTINCT journal_id) > 1
UNION ALL
SELECT 'author_slot', paper_id, author_sequence_number, count(DISTINCT author_id)
FROM mag_paper_authors WHERE author_id IS NOT NULL GROUP BY paper_id, author_sequence_number HAVING count(DISTINCT author_id) > 1
