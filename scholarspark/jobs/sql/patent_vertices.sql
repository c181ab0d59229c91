-- Patent vertices: year of the date and cleaned title and abstract.
SELECT patent_id, patent_type, patent_date, CAST(year(try_strptime(patent_date, '%Y-%m-%d')) AS INTEGER) AS year,
  replace(replace(replace(patent_abstract, chr(9), ' t'), chr(10), ''), '"', '') AS patent_abstract,
  replace(replace(replace(patent_title, chr(9), ' t'), chr(10), ''), '"', '') AS patent_title,
  wipo_kind, num_claims
FROM patents
