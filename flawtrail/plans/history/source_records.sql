-- The records that each configured source keeps under its own basename.
SELECT s.*
FROM {{typed_records}} s JOIN repos USING (repo_id)
WHERE starts_with(file_name, outfile_basename) AND ends_with(file_name, '.json')
