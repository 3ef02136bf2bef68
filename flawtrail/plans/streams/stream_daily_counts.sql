SELECT committer_date::DATE AS day, reftype, count(*) AS mentions, count(DISTINCT (repo_id, hash)) AS commit_count,
    count(*) FILTER (exported_at > committer_date + INTERVAL 168 HOUR) AS late_mentions
FROM {{dated_mentions}}
GROUP BY ALL
