SELECT raw_id, reference, {{reference_type}} AS reftype, count(*) AS occurrences
FROM {{id_matches}}
GROUP BY ALL
