-- Papers per (year, document type).
SELECT year, doc_type, count(*) AS papers FROM mag_papers GROUP BY ALL
