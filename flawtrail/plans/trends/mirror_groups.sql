SELECT repo_id, len(ids) AS reference_count, min(repo_id) OVER same AS mirror_id, count(*) OVER same AS mirror_count
FROM {{reference_sets}}
WINDOW same AS (PARTITION BY ids)
