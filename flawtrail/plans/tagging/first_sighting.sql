SELECT repo_id, reference, first(hash ORDER BY author_date, hash) AS hash, min(author_date) AS author_date,
    count(DISTINCT hash) AS commit_count
FROM {{dated_mentions}}
GROUP BY repo_id, reference
