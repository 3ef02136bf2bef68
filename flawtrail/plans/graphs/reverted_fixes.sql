WITH RECURSIVE both_tables AS (FROM commits UNION ALL BY NAME FROM code_commits),
links AS MATERIALIZED (WITH commits AS (FROM both_tables) FROM {{parent_links}}),
changes AS MATERIALIZED (
    WITH commits AS (FROM both_tables),
    pairs AS (
        SELECT DISTINCT repo_id, hash, kind, to_json([coalesce(new_path, old_path), text])::VARCHAR AS pair
        FROM {{changed_lines}}
        WHERE text IS NOT NULL
    ),
    sets AS (
        SELECT repo_id, hash,
            coalesce(list(pair ORDER BY pair) FILTER (kind = 'added'), []) AS added,
            coalesce(list(pair ORDER BY pair) FILTER (kind = 'deleted'), []) AS deleted
        FROM pairs
        GROUP BY repo_id, hash
    ),
    named AS (
        SELECT repo_id, hash, list(DISTINCT reference ORDER BY reference) AS ids FROM {{commit_mentions}} GROUP BY ALL
    )
    SELECT repo_id, hash, commit_seq, committer_date, msg, added, deleted, ids
    FROM sets JOIN {{distinct_commits}} USING (repo_id, hash) LEFT JOIN named USING (repo_id, hash)
    WHERE added <> deleted
),
opposites AS MATERIALIZED (
    SELECT a.repo_id, a.hash AS start, b.hash, b.commit_seq, b.committer_date
    FROM changes a JOIN changes b ON a.repo_id = b.repo_id AND a.added = b.deleted AND a.deleted = b.added
),
descendants AS (
    SELECT repo_id, start, start AS hash FROM opposites
    UNION
    SELECT d.repo_id, start, child FROM descendants d JOIN links l ON l.repo_id = d.repo_id AND parent = hash
),
undoings AS MATERIALIZED (
    SELECT DISTINCT ON (repo_id, start) * FROM opposites SEMI JOIN descendants USING (repo_id, start, hash)
    ORDER BY commit_seq, hash
)
SELECT fix.repo_id, fix.hash AS fix_hash, ids, revert.hash AS revert_hash, revert.committer_date AS reverted_at,
    restored.hash AS restored_hash
FROM changes fix
JOIN undoings revert ON revert.repo_id = fix.repo_id AND revert.start = fix.hash
LEFT JOIN undoings restored ON restored.repo_id = fix.repo_id AND restored.start = revert.hash
WHERE ids IS NOT NULL AND NOT coalesce(starts_with(msg, 'Revert '), false)
