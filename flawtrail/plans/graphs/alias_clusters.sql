WITH RECURSIVE members AS MATERIALIZED (
    SELECT DISTINCT to_json(['place', hash, fpath])::VARCHAR AS list, reference, {{outside_index}} AS may_link
    FROM {{commit_mentions}}
    UNION
    SELECT to_json(['module', repo_id::VARCHAR, module_key])::VARCHAR, reference, true
    FROM {{module_reference_index}}
    WHERE is_current
),
linking AS (FROM members WHERE may_link QUALIFY count(*) FILTER (reference LIKE 'CVE-%') OVER (PARTITION BY list) <= 1),
links AS MATERIALIZED (SELECT DISTINCT a.reference AS a, b.reference AS b FROM linking a JOIN linking b USING (list)),
closure AS (
    SELECT reference, reference AS member FROM members
    UNION
    SELECT reference, b FROM closure JOIN links ON a = member
)
SELECT reference, coalesce(min(member) FILTER (member LIKE 'CVE-%'), min(member)) AS canonical,
    count(*) AS cluster_size, count(*) FILTER (member LIKE 'CVE-%') AS cve_count
FROM closure
GROUP BY reference
