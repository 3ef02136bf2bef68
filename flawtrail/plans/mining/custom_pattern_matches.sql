SELECT DISTINCT repo_id, hash, fpath, 'CWE-' || coalesce(nullif(ltrim(digits, '0'), ''), '0') AS reference
FROM (SELECT *, unnest(regexp_extract_all(text, '(?i)CWE[-_ ]?([0-9]+)', 1)) AS digits FROM {{searched_texts}})
