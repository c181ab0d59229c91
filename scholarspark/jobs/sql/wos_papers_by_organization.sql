-- Records with an organization matching '%University%', with the match count.
WITH u AS (
  SELECT UID, arg_min(w, {'missing': w.static_data.summary.titles.title IS NULL,
                          'titles': w.static_data.summary.titles.title}) AS r
  FROM wos_records w GROUP BY UID
),
o AS (
  SELECT UID, r.static_data.summary.pub_info._pubyear AS year,
    flatten([a.address_spec.organizations.organization for a in r.static_data.fullrecord_metadata.addresses.address_name]) AS orgs
  FROM u
)
SELECT UID, year, CAST(len([x for x in orgs if x._VALUE LIKE '%University%']) AS INTEGER) AS n_matches
FROM o
WHERE len([x for x in orgs if x._VALUE LIKE '%University%']) > 0
