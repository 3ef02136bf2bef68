WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT DISTINCT ON (repo_id, new_path, commit_seq)
        repo_id, new_path, commit_seq, hash, committer_date, if(change_type = 'RENAME', old_path, NULL) AS came_from
    FROM {{changed_files}}
    WHERE change_type IN ('ADD', 'RENAME')
    ORDER BY hash DESC, came_from DESC NULLS LAST
),
spans AS MATERIALIZED (
    SELECT *, lead(commit_seq) OVER (PARTITION BY repo_id, new_path ORDER BY commit_seq) AS next_seq FROM arrivals
),
walk AS (
    SELECT DISTINCT repo_id, hash, fpath, fpath AS path, commit_seq AS seq, 0::BIGINT AS renames FROM {{file_mentions}}
    UNION ALL
    SELECT w.repo_id, w.hash, fpath, came_from, s.commit_seq - 1, renames + 1
    FROM walk w JOIN spans s ON s.repo_id = w.repo_id AND new_path = path
    WHERE s.commit_seq <= seq AND coalesce(seq < next_seq, true) AND came_from IS NOT NULL
)
SELECT w.repo_id, w.hash, fpath, path AS original_path, renames, s.hash AS created_hash, committer_date AS created_at
FROM (SELECT DISTINCT ON (repo_id, hash, fpath) * FROM walk ORDER BY renames DESC) w
LEFT JOIN spans s ON s.repo_id = w.repo_id AND new_path = path
    AND s.commit_seq <= seq AND coalesce(seq < next_seq, true)
