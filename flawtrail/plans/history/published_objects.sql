-- The objects of all published arrays, without their file and position.
SELECT * REPLACE (
    strftime(author_date, '%Y-%m-%dT%H:%M:%SZ') AS author_date,
    strftime(committer_date, '%Y-%m-%dT%H:%M:%SZ') AS committer_date
)
FROM {{update_sightings}}
