SELECT DISTINCT ON (repo_path, path) repo_path, path AS fpath, commit_hash, author_date, committer_date
FROM (SELECT *, unnest([fpath, if(starts_with(line, 'rename to '), line[11:], NULL)]) AS path FROM {{entry_lines}})
WHERE path IS NOT NULL
ORDER BY page_no DESC, entry_no DESC
