WITH holdings AS (
    SELECT repo_id, ref_type, ref_name, list(DISTINCT reference) AS ids
    FROM {{reached_commits}} JOIN {{commit_mentions}} USING (repo_id, hash)
    GROUP BY ALL
),
sides AS (
    SELECT repo_id, ref_name, coalesce(ids, []) AS own, coalesce(head_ids, []) AS head
    FROM git_refs
    LEFT JOIN holdings USING (repo_id, ref_type, ref_name)
    LEFT JOIN (SELECT repo_id, ids AS head_ids FROM holdings WHERE ref_type = 'head' AND ref_name = 'HEAD')
        USING (repo_id)
    WHERE ref_type = 'branch'
)
SELECT repo_id, ref_name, len(own) AS held, len(head) - len(list_intersect(own, head)) AS behind,
    len(own) - len(list_intersect(own, head)) AS ahead
FROM sides
