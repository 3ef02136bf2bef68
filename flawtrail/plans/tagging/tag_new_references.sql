SELECT DISTINCT ON (repo_id, reference) repo_id, reference, hash, commit_seq
FROM {{unprocessed_mentions}}
ANTI JOIN (SELECT repo_id, ref_name AS reference FROM git_refs WHERE ref_type = 'tag') USING (repo_id, reference)
ORDER BY commit_seq, hash
