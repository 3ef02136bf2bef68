-- The last JSON record of each key, with its parsed dates.
WITH entries AS (
    SELECT * EXCLUDE (json_text), unnest(json_keys(json_text)) AS module_key,
        unnest(json_extract(json_text, '$.*')) AS record, generate_subscripts(json_keys(json_text), 1) AS entry_no
    FROM {{readable_catalogs}}
)
SELECT *,
    try_strptime(regexp_extract(record ->> 'disclosure_date', '^\d{4}-\d\d-\d\d$'), '%Y-%m-%d') AS disclosure_date,
    timezone('UTC', try_strptime(
        regexp_extract(record ->> 'mod_time', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [+-]\d{4}$'), '%Y-%m-%d %H:%M:%S %z'
    )) AS mod_time
FROM entries
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY catalog_id, module_key)
