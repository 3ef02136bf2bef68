SELECT repo_id, count(reference) AS reference_count, count(*) FILTER (repo_count = 1) AS only_here,
    count(*) FILTER (repo_count > 1 AND arrival_rank = 1) AS first_here,
    median(lag_seconds) FILTER (repo_count > 1) / 86400 AS median_lag_days
FROM repos LEFT JOIN {{reference_spread}} USING (repo_id)
GROUP BY repo_id
