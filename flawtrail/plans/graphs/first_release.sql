WITH m AS {{commit_mentions}},
releases AS (
    SELECT repo_id, ref_type, ref_name, hash AS release_hash, commit_seq, committer_date
    FROM git_refs JOIN {{distinct_commits}} USING (repo_id, hash)
    WHERE ref_type = 'tag' AND regexp_matches(ref_name, '^v[0-9]')
),
contents AS (SELECT * FROM releases JOIN {{reached_commits}} USING (repo_id, ref_type, ref_name))
SELECT DISTINCT ON (repo_id, reference)
    repo_id, reference, ref_name AS release_name, release_hash, committer_date AS released_at
FROM m LEFT JOIN contents USING (repo_id, hash)
ORDER BY commit_seq NULLS LAST, ref_name
