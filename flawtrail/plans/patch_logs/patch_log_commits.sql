SELECT * EXCLUDE (lines), len(list_filter(lines, lambda line: starts_with(line, 'diff --git '))) AS files
FROM {{log_entries}}
