WITH cut AS (
    SELECT regexp_extract_all(text, {{id_regex}}) AS ids, regexp_split_to_array(text, {{id_regex}}) AS gaps
    FROM {{searched_texts}}
),
matches AS (
    SELECT ids[i] AS raw_id,
        regexp_matches(right(concat(ids[i - 1], gaps[i]), 1) || left(concat(gaps[i + 1], ids[i + 1]), 1), '[A-Za-z0-9]')
            AS inside
    FROM (SELECT *, generate_subscripts(ids, 1) AS i FROM cut)
)
SELECT reference, count(*) AS occurrences, count(*) FILTER (inside) AS embedded, bool_and(inside) AS only_embedded
FROM (SELECT {{normal_form}} AS reference, inside FROM matches)
GROUP BY reference
HAVING bool_or(inside)
