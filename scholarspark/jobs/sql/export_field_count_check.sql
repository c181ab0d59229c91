-- Lines of the raw tab-separated paper export and those without 25 fields.
WITH r AS (
  SELECT concat_ws(chr(9),
    coalesce(CAST(paper_id AS VARCHAR), ''), coalesce(CAST(rank AS VARCHAR), ''), coalesce(doi, ''), coalesce(doc_type, ''),
    coalesce(paper_title, ''), coalesce(original_title, ''), coalesce(book_title, ''), coalesce(CAST(year AS VARCHAR), ''),
    coalesce(date, ''), coalesce(online_date, ''), coalesce(publisher, ''), coalesce(CAST(journal_id AS VARCHAR), ''),
    coalesce(CAST(conference_series_id AS VARCHAR), ''), coalesce(CAST(conference_instance_id AS VARCHAR), ''),
    coalesce(volume, ''), coalesce(issue, ''), coalesce(first_page, ''), coalesce(last_page, ''),
    coalesce(CAST(reference_count AS VARCHAR), ''), coalesce(CAST(citation_count AS VARCHAR), ''),
    coalesce(CAST(estimated_citation AS VARCHAR), ''), coalesce(original_venue, ''), coalesce(CAST(family_id AS VARCHAR), ''),
    coalesce(CAST(family_rank AS VARCHAR), ''), coalesce(created_date, '')) AS row_text
  FROM mag_papers
),
l AS (SELECT unnest(string_split(row_text, chr(10))) AS line FROM r)
SELECT count(*) AS lines,
  count(*) FILTER (WHERE length(line) - length(replace(line, chr(9), '')) + 1 <> 25) AS bad,
  count(*) FILTER (WHERE length(line) - length(replace(line, chr(9), '')) + 1 = 25) AS good
FROM l
