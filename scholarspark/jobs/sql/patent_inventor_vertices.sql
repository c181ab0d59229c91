-- One vertex per distinct spelling of each inventor id.
SELECT inventor_id,
  replace(concat_ws(' ', disambig_inventor_name_first, disambig_inventor_name_last), '"', '') AS inventor_display_name,
  lower(replace(concat_ws(' ', disambig_inventor_name_first, disambig_inventor_name_last), '"', '')) AS inventor_name,
  male_flag
FROM (SELECT DISTINCT inventor_id, disambig_inventor_name_first, disambig_inventor_name_last, male_flag FROM patent_inventors)
