-- Every line of the sound entries, with the path of its file section and whether it lies after the section's head.
WITH numbered AS (
    SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM {{log_entries}}
),
sectioned AS (
    SELECT *, count(*) FILTER (starts_with(line, 'diff --git '))
        OVER (PARTITION BY repo_path, page_no, entry_no ORDER BY line_no) AS section
    FROM numbered
),
headed AS (
    SELECT *, bool_or(starts_with(line, '@@'))
        OVER (PARTITION BY repo_path, page_no, entry_no, section ORDER BY line_no) AS after_head
    FROM sectioned
)
SELECT *, arg_min(regexp_replace(line[7:], '\t$', ''), line_no)
    FILTER (section > 0 AND NOT after_head AND starts_with(line, '+++ b/'))
    OVER (PARTITION BY repo_path, page_no, entry_no, section) AS fpath
FROM headed
