WITH RECURSIVE links AS MATERIALIZED {{parent_links}},
c AS {{distinct_commits}},
main_line AS (
    SELECT repo_id, hash, 0 AS distance FROM git_refs SEMI JOIN commits USING (repo_id, hash)
    WHERE ref_type = 'head' AND ref_name = 'HEAD'
    UNION
    SELECT m.repo_id, parent, distance + 1
    FROM main_line m JOIN links l ON l.repo_id = m.repo_id AND child = hash AND is_first
),
-- What lies behind another main-line commit has landed there or earlier, so the walk stops at it.
side_links AS MATERIALIZED (FROM links l ANTI JOIN main_line m ON l.repo_id = m.repo_id AND parent = hash),
contained AS (
    SELECT repo_id, hash, hash AS landing_hash, distance FROM main_line
    UNION
    SELECT k.repo_id, parent, landing_hash, distance
    FROM contained k JOIN side_links l ON l.repo_id = k.repo_id AND child = hash
),
landings AS (SELECT repo_id, hash, arg_max(landing_hash, distance) AS landing_hash FROM contained GROUP BY ALL)
SELECT own.repo_id, own.hash, landing_hash, target.committer_date AS landed_at,
    date_sub('second', own.committer_date, target.committer_date) AS wait_seconds
FROM (SELECT DISTINCT repo_id, hash, committer_date FROM {{dated_mentions}}) own
LEFT JOIN landings USING (repo_id, hash)
LEFT JOIN c target ON target.repo_id = own.repo_id AND target.hash = landing_hash
