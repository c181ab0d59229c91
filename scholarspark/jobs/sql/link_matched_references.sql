WITH one AS (SELECT UID, first(struct_pack(i := dynamic_data.cluster_related.identifiers.identifier, r := static_data.fullrecord_metadata.references.reference)) AS v FROM wos_records GROUP BY UID),
found AS (SELECT UID, v.r AS r, list_filter(v.i, lambda x: x._type = 'pmid')[1]._value AS pmid FROM one)
SELECT substring(pmid, 9, 20) AS PID, UID, list_transform(r, lambda x: x.uid) AS referenceID, list_transform(r, lambda x: x.year) AS referenceYear
FROM found WHERE pmid IS NOT NULL
