WITH events AS (
    SELECT *, committer_date > lag(committer_date) OVER in_order + INTERVAL 720 HOUR AS opens
    FROM (SELECT DISTINCT reference, hash, committer_date FROM {{dated_mentions}})
    WINDOW in_order AS (PARTITION BY reference ORDER BY committer_date)
)
SELECT reference, min(committer_date) AS started_at, max(committer_date) AS ended_at, count(*) AS commit_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY reference ORDER BY committer_date) AS burst FROM events)
GROUP BY reference, burst
