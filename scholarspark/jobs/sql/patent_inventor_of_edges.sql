SELECT patent_id, inventor_id FROM patent_inventors
