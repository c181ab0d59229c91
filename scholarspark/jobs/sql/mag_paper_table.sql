-- Typed, cleaned paper vertices.
SELECT paper_id AS paperId, rank, doi, doc_type AS docType, paper_title AS paperTitle,
  replace(replace(original_title, '"', ''), '\', '') AS originalTitle,
  replace(replace(book_title, '"', ''), '\', '') AS bookTitle,
  year, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, online_date AS onlineDate,
  replace(replace(publisher, '"', ''), '\', '') AS publisher,
  journal_id AS journalId, conference_series_id AS conferenceSeriesId, conference_instance_id AS conferenceInstanceId,
  volume, issue, first_page AS firstPage, last_page AS lastPage, reference_count AS referenceCount,
  citation_count AS citationCount, estimated_citation AS estimatedCitation,
  replace(replace(original_venue, '"', ''), '\', '') AS originalVenue,
  family_id AS familyId, family_rank AS familyRank, CAST(try_strptime(created_date, '%Y-%m-%d') AS DATE) AS createdDate
FROM mag_papers
