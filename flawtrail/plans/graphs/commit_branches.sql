SELECT repo_id, hash,
    coalesce(list(ref_name ORDER BY ref_name) FILTER (ref_type = 'branch'), []) AS branches,
    count(*) FILTER (ref_type = 'head' AND ref_name = 'HEAD') > 0 AS in_main_branch
FROM {{distinct_commits}} LEFT JOIN {{reached_commits}} USING (repo_id, hash)
GROUP BY repo_id, hash
