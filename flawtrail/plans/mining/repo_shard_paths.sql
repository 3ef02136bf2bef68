SELECT repo_id, clone_url, concat_ws('/', id[1:2], nullif(id[3:4], ''), nullif(id[5:6], ''), id) AS shard_path
FROM (SELECT *, repo_id::VARCHAR AS id FROM repos)
