-- Distinct ordered pairs of different inventors sharing a patent.
SELECT DISTINCT a.inventor_id, b.inventor_id AS coinventor_id
FROM patent_inventors a JOIN patent_inventors b ON a.patent_id = b.patent_id AND a.inventor_id <> b.inventor_id
