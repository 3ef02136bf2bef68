WITH records AS (
    SELECT m.*, row_number() OVER (
        PARTITION BY catalog_id
        ORDER BY mod_time, reference, path NULLS LAST, description NULLS LAST, disclosure_date NULLS LAST
    ) AS record_no
    FROM {{export_module_mentions}} m JOIN module_catalogs USING (catalog_id)
    WHERE reference ILIKE 'cve-%' AND mod_time >= timezone('UTC', fetched_at)::DATE - 7
)
SELECT catalog_id, record_no,
    unnest(['REFERENCE', 'DISCLOSURE_DATE', 'MOD_TIME', 'PATH', 'DESCRIPTION']) AS field,
    unnest([reference, coalesce(disclosure_date::VARCHAR, 'NaT'), mod_time::VARCHAR || '+00:00', path, description])
        AS value
FROM records
