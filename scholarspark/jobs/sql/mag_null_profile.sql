-- Null and non-null counts per column of the paper table.
SELECT column_name, s.nulls AS nulls, s.non_nulls AS non_nulls FROM (
UNPIVOT (
  SELECT
    {'nulls': count(*) - count(paper_id), 'non_nulls': count(paper_id)} AS paper_id,
    {'nulls': count(*) - count(rank), 'non_nulls': count(rank)} AS rank,
    {'nulls': count(*) - count(doi), 'non_nulls': count(doi)} AS doi,
    {'nulls': count(*) - count(doc_type), 'non_nulls': count(doc_type)} AS doc_type,
    {'nulls': count(*) - count(paper_title), 'non_nulls': count(paper_title)} AS paper_title,
    {'nulls': count(*) - count(original_title), 'non_nulls': count(original_title)} AS original_title,
    {'nulls': count(*) - count(book_title), 'non_nulls': count(book_title)} AS book_title,
    {'nulls': count(*) - count(year), 'non_nulls': count(year)} AS year,
    {'nulls': count(*) - count(date), 'non_nulls': count(date)} AS date,
    {'nulls': count(*) - count(online_date), 'non_nulls': count(online_date)} AS online_date,
    {'nulls': count(*) - count(publisher), 'non_nulls': count(publisher)} AS publisher,
    {'nulls': count(*) - count(journal_id), 'non_nulls': count(journal_id)} AS journal_id,
    {'nulls': count(*) - count(conference_series_id), 'non_nulls': count(conference_series_id)} AS conference_series_id,
    {'nulls': count(*) - count(conference_instance_id), 'non_nulls': count(conference_instance_id)} AS conference_instance_id,
    {'nulls': count(*) - count(volume), 'non_nulls': count(volume)} AS volume,
    {'nulls': count(*) - count(issue), 'non_nulls': count(issue)} AS issue,
    {'nulls': count(*) - count(first_page), 'non_nulls': count(first_page)} AS first_page,
    {'nulls': count(*) - count(last_page), 'non_nulls': count(last_page)} AS last_page,
    {'nulls': count(*) - count(reference_count), 'non_nulls': count(reference_count)} AS reference_count,
    {'nulls': count(*) - count(citation_count), 'non_nulls': count(citation_count)} AS citation_count,
    {'nulls': count(*) - count(estimated_citation), 'non_nulls': count(estimated_citation)} AS estimated_citation,
    {'nulls': count(*) - count(original_venue), 'non_nulls': count(original_venue)} AS original_venue,
    {'nulls': count(*) - count(family_id), 'non_nulls': count(family_id)} AS family_id,
    {'nulls': count(*) - count(family_rank), 'non_nulls': count(family_rank)} AS family_rank,
    {'nulls': count(*) - count(created_date), 'non_nulls': count(created_date)} AS created_date
  FROM mag_papers
) ON COLUMNS(*) INTO NAME column_name VALUE s
)
