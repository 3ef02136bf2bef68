-- One row per catalog, module and normalised ID listed.
SELECT DISTINCT * EXCLUDE (raw_id), {{normal_form}} AS reference
FROM (
    SELECT * EXCLUDE (written), unnest(regexp_extract_all(written, {{id_regex}})) AS raw_id
    FROM (SELECT * EXCLUDE (refs), unnest(refs) AS written FROM {{module_records}})
)
