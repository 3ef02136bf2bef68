-- The links from commits to those of their parents that the same repository has.
SELECT *
FROM (
    SELECT repo_id, hash AS child, unnest(parents) AS parent, generate_subscripts(parents, 1) = 1 AS is_first
    FROM {{distinct_commits}}
)
SEMI JOIN (SELECT repo_id, hash AS parent FROM commits) USING (repo_id, parent)
