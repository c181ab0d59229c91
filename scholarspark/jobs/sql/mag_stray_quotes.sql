-- (paper, column) pairs whose text starts or ends with a double quote.
SELECT paper_id, column_name FROM (
UNPIVOT (
  SELECT paper_id, doi, doc_type, paper_title, original_title, book_title, date, online_date, publisher,
         volume, issue, first_page, last_page, original_venue, created_date
  FROM mag_papers
) ON COLUMNS(* EXCLUDE (paper_id)) INTO NAME column_name VALUE v
) WHERE starts_with(v, '"') OR ends_with(v, '"')
