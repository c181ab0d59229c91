-- Inventor ids under more than one spelling.
SELECT inventor_id, count(*) AS variants, sum(n)::BIGINT AS rows FROM (
  SELECT inventor_id, disambig_inventor_name_first, disambig_inventor_name_last, male_flag, count(*) AS n
  FROM patent_inventors GROUP BY ALL
) GROUP BY inventor_id HAVING count(*) > 1
