SELECT nullif(lower(trim(author.email, ' ')), '') AS contributor, count(DISTINCT hash) AS commit_count,
    count(DISTINCT repo_id) AS repo_count, count(DISTINCT reference) AS reference_count,
    count(*) FILTER (turn = 1) AS firsts, min(committer_date) AS first_date, max(committer_date) AS last_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY reference ORDER BY committer_date, hash, repo_id) AS turn
    FROM {{dated_mentions}}
)
GROUP BY 1
