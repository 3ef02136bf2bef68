SELECT reference, hash, project_name, author_date, count(*) OVER (PARTITION BY reference) AS projects
FROM {{rollup_sightings}}
QUALIFY row_number() OVER (PARTITION BY reference ORDER BY author_date NULLS LAST, hash) = 1
