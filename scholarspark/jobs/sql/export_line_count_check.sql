-- Rows, physical lines and line breaks inside values of quoted CSV exports.
WITH lf AS (
  SELECT 'mag_papers' AS table_name, count(*) AS rows,
    sum(coalesce(length(doi) - length(replace(doi, chr(10), '')), 0)
      + coalesce(length(doc_type) - length(replace(doc_type, chr(10), '')), 0)
      + coalesce(length(paper_title) - length(replace(paper_title, chr(10), '')), 0)
      + coalesce(length(original_title) - length(replace(original_title, chr(10), '')), 0)
      + coalesce(length(book_title) - length(replace(book_title, chr(10), '')), 0)
      + coalesce(length(date) - length(replace(date, chr(10), '')), 0)
      + coalesce(length(online_date) - length(replace(online_date, chr(10), '')), 0)
      + coalesce(length(publisher) - length(replace(publisher, chr(10), '')), 0)
      + coalesce(length(volume) - length(replace(volume, chr(10), '')), 0)
      + coalesce(length(issue) - length(replace(issue, chr(10), '')), 0)
      + coalesce(length(first_page) - length(replace(first_page, chr(10), '')), 0)
      + coalesce(length(last_page) - length(replace(last_page, chr(10), '')), 0)
      + coalesce(length(original_venue) - length(replace(original_venue, chr(10), '')), 0)
      + coalesce(length(created_date) - length(replace(created_date, chr(10), '')), 0)) AS extra
  FROM mag_papers
  UNION ALL
  SELECT 'patents', count(*),
    sum(coalesce(length(patent_id) - length(replace(patent_id, chr(10), '')), 0)
      + coalesce(length(patent_type) - length(replace(patent_type, chr(10), '')), 0)
      + coalesce(length(patent_date) - length(replace(patent_date, chr(10), '')), 0)
      + coalesce(length(patent_title) - length(replace(patent_title, chr(10), '')), 0)
      + coalesce(length(patent_abstract) - length(replace(patent_abstract, chr(10), '')), 0)
      + coalesce(length(wipo_kind) - length(replace(wipo_kind, chr(10), '')), 0))
  FROM patents
)
SELECT table_name, rows, CAST(rows + extra + 1 AS BIGINT) AS lines, CAST(extra AS BIGINT) AS extra FROM lf
