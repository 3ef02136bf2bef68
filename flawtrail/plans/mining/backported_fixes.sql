WITH changes AS (
    SELECT repo_id, hash, list_sort(list(DISTINCT to_json([new_path, text])::VARCHAR)) AS change
    FROM {{changed_lines}} SEMI JOIN {{commit_mentions}} USING (repo_id, hash)
    WHERE kind = 'added'
    GROUP BY ALL
)
SELECT repo_id, hash, first(repo_id) OVER same AS original_repo_id, first(hash) OVER same AS original_hash,
    date_sub('second', first(committer_date) OVER same, committer_date) AS delay_seconds
FROM changes JOIN {{distinct_commits}} USING (repo_id, hash)
WINDOW same AS (PARTITION BY author_date, change ORDER BY committer_date, hash, repo_id)
QUALIFY hash <> original_hash
