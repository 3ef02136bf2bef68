SELECT DISTINCT ON (repo_id, reference) repo_id, reference, hash, commit_seq
FROM {{dated_mentions}}
ORDER BY commit_seq, hash
