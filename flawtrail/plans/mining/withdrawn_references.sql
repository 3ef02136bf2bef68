WITH found AS (
    SELECT repo_id, hash, coalesce(new_path, old_path) AS fpath, {{normal_form}} AS reference, kind
    FROM (SELECT *, unnest(regexp_extract_all(text, {{id_regex}})) AS raw_id FROM {{changed_lines}})
),
added AS (SELECT * EXCLUDE (kind) FROM found WHERE kind = 'added'),
deleted AS (SELECT * EXCLUDE (kind) FROM found WHERE kind = 'deleted'),
gains AS (
    SELECT repo_id, hash, fpath, list(reference ORDER BY reference) AS gained
    FROM (FROM added EXCEPT FROM deleted)
    GROUP BY ALL
)
SELECT repo_id, hash, fpath, reference,
    CASE
        WHEN EXISTS (FROM added a WHERE a.repo_id = w.repo_id AND a.hash = w.hash AND a.reference = w.reference)
            THEN 'moved'
        WHEN gained IS NOT NULL THEN 'replaced'
        ELSE 'removed'
    END AS outcome,
    coalesce(gained, []) AS replaced_by
FROM (FROM deleted EXCEPT FROM added) w
LEFT JOIN (SELECT repo_id AS g_repo, hash AS g_hash, fpath AS g_path, gained FROM gains)
    ON g_repo = repo_id AND g_hash = hash AND g_path IS NOT DISTINCT FROM fpath
