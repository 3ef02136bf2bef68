SELECT repo_id, module_key, reference, fpath, hash, author.email AS author_email, committer_date
FROM (
    SELECT repo_id, module_key, reference, if(path LIKE '/%', path[2:], path) AS fpath
    FROM {{module_listings}} SEMI JOIN (FROM {{readable_catalogs}} WHERE is_current) USING (catalog_id)
)
LEFT JOIN {{file_mentions}} USING (repo_id, fpath, reference)
QUALIFY row_number() OVER (PARTITION BY repo_id, module_key, reference ORDER BY commit_seq, hash) = 1
