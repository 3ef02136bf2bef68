WITH RECURSIVE held AS (SELECT DISTINCT repo_id, hash FROM commits),
named AS (SELECT DISTINCT repo_id, reference FROM {{commit_mentions}}),
links AS MATERIALIZED (SELECT DISTINCT a.repo_id AS a, b.repo_id AS b FROM held a JOIN held b USING (hash)),
closure AS (
    SELECT repo_id, repo_id AS member FROM held
    UNION
    SELECT repo_id, b FROM closure JOIN links ON a = member
),
shared AS (
    SELECT repo_id, count(*) FILTER (holders > 1) AS shared_commits
    FROM (SELECT repo_id, count(*) OVER (PARTITION BY hash) AS holders FROM held)
    GROUP BY repo_id
),
missing AS (
    SELECT repo_id, list(reference ORDER BY reference) AS ids
    FROM (SELECT c.repo_id, reference FROM closure c JOIN named n ON n.repo_id = member EXCEPT FROM named)
    GROUP BY repo_id
)
SELECT repo_id, family_id, family_size, shared_commits, coalesce(ids, []) AS missing_ids
FROM (SELECT repo_id, min(member) AS family_id, count(*) AS family_size FROM closure GROUP BY repo_id)
JOIN shared USING (repo_id)
LEFT JOIN missing USING (repo_id)
