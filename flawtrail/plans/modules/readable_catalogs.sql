-- The catalogs that are one complete JSON object, numbered within their source.
SELECT * REPLACE (timezone('UTC', fetched_at) AS fetched_at),
    row_number() OVER (PARTITION BY repo_id ORDER BY fetched_at, catalog_id) AS catalog_no,
    row_number() OVER (PARTITION BY repo_id ORDER BY fetched_at DESC, catalog_id DESC) = 1 AS is_current
FROM module_catalogs
WHERE CASE WHEN json_valid(json_text) THEN json_type(json_text) = 'OBJECT' END
