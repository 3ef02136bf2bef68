SELECT reference[5:8]::INTEGER AS cve_year, count(in_commit) AS mentioned,
    count(*) FILTER (in_commit AND in_module) AS with_module, count(*) FILTER (in_commit IS NULL) AS module_only,
    with_module / nullif(mentioned, 0) AS coverage
FROM (SELECT DISTINCT reference, true AS in_commit FROM {{commit_mentions}})
FULL JOIN (SELECT DISTINCT reference, true AS in_module FROM {{module_reference_index}} WHERE is_current)
    USING (reference)
WHERE regexp_matches(reference, '^CVE-[0-9]{4}-.')
GROUP BY 1
