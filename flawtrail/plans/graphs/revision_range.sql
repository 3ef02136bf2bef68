WITH reached AS {{reached_commits}}
SELECT repo_id, hash, commit_seq
FROM (
    SELECT repo_id, hash FROM reached WHERE ref_type = 'head' AND ref_name = 'HEAD'
    EXCEPT
    SELECT repo_id, hash FROM reached WHERE ref_type = 'tag' AND ref_name = 'last_run'
) JOIN {{distinct_commits}} USING (repo_id, hash)
