SELECT location_id, inventor_id FROM patent_inventors WHERE location_id IS NOT NULL
