SELECT upper(written) AS candidate, count(*) AS occurrences, count(DISTINCT hash) AS commit_count
FROM (
    SELECT hash, unnest(regexp_extract_all(text, '(?i)(CVE|CNVD|ICSA)[-_: –]+[0-9]+([-_–][0-9]+)+[A-Z]?')) AS written
    FROM {{searched_texts}}
)
WHERE NOT regexp_matches(written, {{id_regex}})
GROUP BY 1
