SELECT DISTINCT repo_id, hash, reference, catalog_id, date_sub('second', committer_date, fetched_at) AS delay_seconds
FROM {{dated_mentions}} JOIN {{module_listings}} USING (repo_id, reference)
WHERE fetched_at BETWEEN committer_date AND committer_date + INTERVAL 720 HOUR
