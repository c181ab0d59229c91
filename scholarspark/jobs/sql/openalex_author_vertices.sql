SELECT split_part(id, '.org/', -1) AS openalex_author_id, ids.mag AS mag_id, split_part(ids.orcid, '.org/', -1) AS orc_id,
  split_part(split_part(ids.scopus, 'authorID=', -1), '&', 1) AS scopus_id, split_part(ids.twitter, 'twitter.com/', -1) AS twitter_id,
  split_part(ids.wikipedia, 'wiki/', -1) AS wiki_id, works_count, cited_by_count, created_date, updated_date,
  lower(display_name) AS author_name, display_name,
  '|' || nullif(array_to_string(display_name_alternatives, '|'), '') || '|' AS alternative_names, works_api_url
FROM openalex_authors
