WITH shifted AS (
    SELECT * REPLACE (
        author_date + to_seconds(coalesce(author_timezone, 0)) AS author_date,
        committer_date + to_seconds(coalesce(committer_timezone, 0)) AS committer_date
    )
    FROM {{load_stored_sightings}}
    WHERE reference IS NOT NULL AND hash IS NOT NULL AND {{outside_index}}
),
-- arg_min passes over rows whose first argument is null.
per_commit AS (
    SELECT reference,
        arg_min(least(author_date, committer_date), record_id) AS min_date,
        {{reference_type}} AS reftype,
        list_sort(list_distinct(list(fpath))) AS fpath,
        arg_min(project_name, record_id) AS project_name,
        arg_min(data_source, record_id) AS data_source,
        hash,
        arg_min(msg, record_id) AS msg,
        arg_min(author_name, record_id) AS author_name,
        arg_min(author_email, record_id) AS author_email,
        arg_min(author_date, record_id) AS author_date,
        arg_min(committer_name, record_id) AS committer_name,
        arg_min(committer_email, record_id) AS committer_email,
        arg_min(committer_date, record_id) AS committer_date
    FROM shifted
    GROUP BY reference, hash
)
SELECT DISTINCT ON (reference, project_name) * FROM per_commit ORDER BY min_date NULLS LAST, hash
