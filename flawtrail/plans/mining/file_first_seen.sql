WITH touched AS (
    SELECT DISTINCT ON (repo_id, fpath) repo_id, fpath, hash, author_date, committer_date
    FROM (SELECT *, unnest([old_path, new_path]) AS fpath FROM {{changed_files}})
    WHERE fpath IS NOT NULL
    ORDER BY commit_seq, hash
),
gained AS (
    SELECT DISTINCT ON (repo_id, fpath) repo_id, fpath, committer_date AS first_mention_date
    FROM {{file_mentions}}
    ORDER BY commit_seq, hash
)
SELECT * FROM touched LEFT JOIN gained USING (repo_id, fpath)
