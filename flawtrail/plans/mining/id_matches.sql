WITH found AS (SELECT *, regexp_extract_all(text, {{id_regex}}) AS ids FROM {{searched_texts}})
SELECT *, {{normal_form}} AS reference
FROM (SELECT * EXCLUDE (text, ids), generate_subscripts(ids, 1)::INTEGER AS match_no, unnest(ids) AS raw_id FROM found)
