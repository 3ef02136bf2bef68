SELECT year,
    (row_number() OVER (PARTITION BY year ORDER BY repo_count DESC, commit_count DESC, reference))::INTEGER AS place,
    reference, repo_count, commit_count
FROM (
    SELECT year(committer_date)::INTEGER AS year, reference, count(DISTINCT repo_id) AS repo_count,
        count(DISTINCT hash) AS commit_count
    FROM {{dated_mentions}}
    WHERE {{outside_index}}
    GROUP BY ALL
)
QUALIFY place <= 10
