WITH lines AS (
    SELECT repo_path, parts, regexp_replace(string_split(plus_lines[1], ' ')[2], '^b/', '') AS fpath,
        unnest(plus_lines) AS line
    FROM {{log_pieces}}
    WHERE reason IS NULL
),
matches AS (
    SELECT repo_path, parts, fpath,
        unnest(list_distinct(list_transform(regexp_extract_all(line, {{id_regex}}), lambda id: upper(id)))) AS raw_id
    FROM lines
)
SELECT parts[1] AS commit_hash, parts[2] AS committer_name, parts[3] AS author_date, parts[4] AS committer_date,
    parts[5] AS subject, fpath, d.author_date AS file_author_init_date, d.committer_date AS file_committer_init_date,
    string_split(rtrim(repo_path, '/'), '/')[-1] AS origin, {{normal_form}} AS vul_id
FROM matches LEFT JOIN (FROM {{patch_log_file_dates}} WHERE fpath <> '/dev/null') d USING (repo_path, fpath)
