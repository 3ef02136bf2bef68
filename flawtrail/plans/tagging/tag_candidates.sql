-- Every tag name with its old commit and the batch's earliest one.
SELECT repo_id, ref_name, old_hash, new_hash, new_date
FROM (SELECT repo_id, ref_name, hash AS old_hash FROM git_refs WHERE ref_type = 'tag')
FULL JOIN (
    SELECT DISTINCT ON (repo_id, reference) repo_id, reference AS ref_name, hash AS new_hash, author_date AS new_date
    FROM {{unprocessed_mentions}}
    ORDER BY author_date, hash
) USING (repo_id, ref_name)
