WITH filed AS (
  SELECT patent_id, min(try_cast(filing_date AS DATE)) AS earliest_application_date
  FROM (SELECT patent_id, unnest(applications, recursive := true) FROM patent_records) GROUP BY patent_id
), classes AS (
  SELECT DISTINCT patent_id, uspc_mainclass_id FROM (SELECT patent_id, unnest(uspc, recursive := true) FROM patent_records) WHERE uspc_mainclass_id IS NOT NULL
), days AS (
  SELECT p.patent_id, c.uspc_mainclass_id, f.earliest_application_date,
    date_diff('day', f.earliest_application_date, try_cast(p.patent_date AS DATE))::INT AS patent_processing_days
  FROM patents p LEFT JOIN filed f USING (patent_id) LEFT JOIN classes c USING (patent_id)
)
SELECT *, CASE WHEN uspc_mainclass_id IS NOT NULL THEN avg(patent_processing_days) OVER (PARTITION BY uspc_mainclass_id) END AS mainclass_average_days
FROM days
