SELECT * EXCLUDE (name, fullname)
FROM (
    SELECT DISTINCT catalog_id, reference, disclosure_date, mod_time, path,
        trim(regexp_replace(description, {{space_class}} || '+', ' ', 'g'), ' ') AS description, name, fullname
    FROM (
        SELECT * EXCLUDE (refs), unnest(refs) AS reference FROM {{module_records}}
        UNION ALL BY NAME
        SELECT * FROM {{module_listings}}
    )
    WHERE reference IS NOT NULL
)
