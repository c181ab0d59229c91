WITH one AS (SELECT UID, arg_min({'t': w.static_data.summary.titles.title, 'p': w.static_data.fullrecord_metadata.abstracts.abstract.abstract_text.p},
    {'missing': w.static_data.summary.titles.title IS NULL, 'titles': w.static_data.summary.titles.title}) AS v FROM wos_records w GROUP BY UID),
texts AS (
  SELECT UID, concat_ws(' ', list_filter(v.t, lambda x: x._type = 'item')[1]._VALUE, array_to_string(v.p, ' '), list_filter(v.t, lambda x: x._type = 'source')[1]._VALUE) AS text FROM one
), told AS (SELECT UID, list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda x: lower(x)) AS tokens FROM texts),
freq AS (SELECT UID, len(any_value(tokens)) AS length, token, count(*) AS f FROM (SELECT UID, tokens, unnest(tokens) AS token FROM told) GROUP BY UID, token),
stats AS (SELECT count(*) AS n_all, avg(len(tokens)) AS mean FROM told), holders AS (SELECT token, count(*) AS n FROM freq GROUP BY token),
asked AS (SELECT DISTINCT field_of_study_id, normalized_name AS query, unnest(list_transform(regexp_extract_all(normalized_name, '[\p{L}\p{Nd}]+'), lambda x: lower(x))) AS token FROM mag_fields),
scores AS (
  SELECT field_of_study_id, query, UID, round(sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
  FROM asked JOIN freq USING (token) JOIN holders USING (token), stats GROUP BY ALL
)
SELECT field_of_study_id, query, (row_number() OVER (PARTITION BY field_of_study_id ORDER BY score DESC, UID))::INT AS rank, UID, score
FROM scores QUALIFY rank <= 20
