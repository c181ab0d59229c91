-- One edge per resolved reference of every row, repeats kept.
SELECT UID AS citing, ref.uid AS cited
FROM (SELECT UID, unnest(static_data.fullrecord_metadata.references.reference) AS ref FROM wos_records)
WHERE contains(ref.uid, 'WOS:') AND NOT contains(ref.uid, '.')
