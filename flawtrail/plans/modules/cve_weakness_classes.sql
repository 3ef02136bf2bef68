WITH texts AS (
    SELECT DISTINCT hash || coalesce(msg, '') AS unit, hash, NULL AS module, msg AS text FROM commits
    UNION ALL
    SELECT catalog_id || ' ' || module_key, NULL, repo_id || ' ' || module_key, unnest(refs) FROM {{module_records}}
),
cves AS (
    SELECT unit, min(reference) AS reference
    FROM (
        SELECT unit, {{normal_form}} AS reference
        FROM (SELECT unit, unnest(regexp_extract_all(text, {{id_regex}})) AS raw_id FROM texts)
    )
    WHERE reference LIKE 'CVE-%'
    GROUP BY unit
    HAVING count(DISTINCT reference) = 1
)
SELECT reference, 'CWE-' || coalesce(nullif(ltrim(digits, '0'), ''), '0') AS weakness,
    count(DISTINCT hash) AS commit_count, count(DISTINCT module) AS module_count
FROM (SELECT *, unnest(regexp_extract_all(text, '(?i)CWE[-_ ]?([0-9]+)', 1)) AS digits FROM texts)
JOIN cves USING (unit)
GROUP BY ALL
