SELECT repo_id, coalesce(array_to_string(parts[1:depth], '/'), '') AS directory, count(DISTINCT fpath) AS file_count,
    count(DISTINCT reference) AS reference_count, count(DISTINCT hash) AS commit_count
FROM (
    SELECT *, unnest(range(len(parts))) AS depth
    FROM (SELECT repo_id, hash, reference, fpath, string_split(fpath, '/') AS parts FROM {{file_mentions}})
)
GROUP BY 1, 2
