SELECT * FROM {{dated_mentions}} ANTI JOIN scan_ledger USING (repo_id, hash)
