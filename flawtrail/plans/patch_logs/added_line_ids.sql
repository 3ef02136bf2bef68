SELECT repo_path, commit_hash, committer_date, fpath, {{normal_form}} AS reference
FROM (
    SELECT *, unnest(regexp_extract_all(line, {{id_regex}})) AS raw_id
    FROM {{entry_lines}}
    WHERE after_head AND fpath IS NOT NULL AND starts_with(line, '+')
)
