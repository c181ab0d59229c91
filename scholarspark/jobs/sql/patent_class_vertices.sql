WITH u AS (SELECT unnest(uspc, recursive := true) FROM patent_records), w AS (SELECT unnest(wipo, recursive := true) FROM patent_records),
i AS (SELECT unnest(ipc, recursive := true) FROM patent_records), n AS (SELECT unnest(nber, recursive := true) FROM patent_records)
SELECT DISTINCT * FROM (
  SELECT 'uspc' AS scheme, uspc_mainclass_id::VARCHAR AS class_id, 'mainclass' AS level, uspc_mainclass_title AS label FROM u
  UNION ALL SELECT 'uspc', uspc_subclass_id, 'subclass', replace(uspc_subclass_title, chr(9), '') FROM u
  UNION ALL SELECT 'wipo', wipo_field_id::VARCHAR, 'field_title', wipo_field_title FROM w
  UNION ALL SELECT 'wipo', wipo_field_id::VARCHAR, 'sector_title', wipo_sector_title FROM w
  UNION ALL SELECT 'ipc', ipc_sequence::VARCHAR, level, label FROM i UNPIVOT INCLUDE NULLS (label FOR level IN (
    section, ipc_class, subclass, main_group, subgroup, symbol_position, classification_value, classification_data_source))
  UNION ALL SELECT 'nber', category_id::VARCHAR, 'category', category_title FROM n
  UNION ALL SELECT 'nber', subcategory_id::VARCHAR, 'sub_category', subcategory_title FROM n
) WHERE class_id IS NOT NULL
