WITH named AS (SELECT repo_id, hash, reference, bool_or(in_message) AS in_message FROM {{id_matches}} GROUP BY ALL)
SELECT repo_id, hash,
    coalesce(list(reference ORDER BY reference) FILTER (in_message), []) AS msg_ids,
    coalesce(list(reference ORDER BY reference) FILTER (reference IS NOT NULL), []) AS all_ids,
    coalesce(list(reference ORDER BY reference) FILTER (NOT in_message), []) AS code_only_ids
FROM {{distinct_commits}} LEFT JOIN named USING (repo_id, hash)
GROUP BY repo_id, hash
