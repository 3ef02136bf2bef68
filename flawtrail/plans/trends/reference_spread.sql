SELECT *, rank() OVER (PARTITION BY reference ORDER BY first_date) AS arrival_rank,
    date_sub('second', min(first_date) OVER (PARTITION BY reference), first_date) AS lag_seconds,
    count(*) OVER (PARTITION BY reference) AS repo_count
FROM (SELECT reference, repo_id, min(committer_date) AS first_date FROM {{dated_mentions}} GROUP BY ALL)
