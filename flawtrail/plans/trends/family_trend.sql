SELECT reftype, month, count(*) AS mentions, count(*) FILTER (fpath = 'COMMIT_MSG') AS message_mentions,
    count(DISTINCT reference) AS reference_count, count(DISTINCT hash) AS commit_count
FROM (SELECT *, date_trunc('month', committer_date)::DATE AS month FROM {{dated_mentions}})
GROUP BY CUBE (reftype, month)
