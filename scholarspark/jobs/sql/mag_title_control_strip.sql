-- Titles with Unicode Cc characters deleted.
SELECT paper_id, regexp_replace(original_title, '[\x00-\x1f\x7f-\x9f]', '', 'g') AS original_title,
       coalesce(regexp_replace(original_title, '[\x00-\x1f\x7f-\x9f]', '', 'g') <> original_title, false) AS changed
FROM mag_papers
