-- Every commit that each head, branch, release and last-run marker reaches.
WITH RECURSIVE links AS MATERIALIZED {{parent_links}},
reached AS (
    SELECT repo_id, ref_type, ref_name, hash FROM git_refs SEMI JOIN commits USING (repo_id, hash)
    WHERE ref_type <> 'tag' OR regexp_matches(ref_name, '^v[0-9]|^last_run$')
    UNION
    SELECT r.repo_id, ref_type, ref_name, parent FROM reached r JOIN links l ON l.repo_id = r.repo_id AND child = hash
)
SELECT * FROM reached
