-- Reference rows per citing year and lag between citing and cited years.
SELECT CAST(a.year AS INTEGER) AS citing_year, CAST(a.year - b.year AS INTEGER) AS lag, count(*) AS references
FROM mag_references r
JOIN mag_papers a ON a.paper_id = r.paper_id
JOIN mag_papers b ON b.paper_id = r.paper_reference_id
WHERE a.year IS NOT NULL AND b.year IS NOT NULL
GROUP BY 1, 2
