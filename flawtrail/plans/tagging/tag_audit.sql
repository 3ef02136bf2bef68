WITH m AS {{dated_mentions}},
tags AS (
    SELECT repo_id, ref_name, {{normal_form}} AS reference, hash
    FROM (SELECT *, ref_name AS raw_id FROM git_refs)
    WHERE ref_type = 'tag' AND regexp_full_match(ref_name, {{id_regex}})
),
expected AS (SELECT repo_id, reference, first(hash ORDER BY commit_seq, hash) AS expected_hash FROM m GROUP BY ALL)
SELECT t.*, expected_hash,
    CASE
        WHEN NOT EXISTS (FROM commits c WHERE c.repo_id = t.repo_id AND c.hash = t.hash) THEN 'dangling'
        WHEN NOT EXISTS (FROM m WHERE m.repo_id = t.repo_id AND m.hash = t.hash AND m.reference = t.reference)
            THEN 'not_mentioned'
        WHEN t.hash <> expected_hash THEN 'not_first'
        ELSE 'ok'
    END AS status
FROM tags t LEFT JOIN expected USING (repo_id, reference)
