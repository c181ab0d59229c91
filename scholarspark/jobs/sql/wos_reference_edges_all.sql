-- Every reference of every row, resolved or not.
SELECT UID AS citing, ref.uid AS cited, ref.year AS cited_year,
       coalesce(contains(ref.uid, 'WOS:') AND NOT contains(ref.uid, '.'), false) AS resolved
FROM (SELECT UID, unnest(static_data.fullrecord_metadata.references.reference) AS ref FROM wos_records)
