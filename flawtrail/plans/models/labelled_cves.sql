-- The rows that the exploit model scores, without the score.
SELECT reference, min(committer_date) AS first_date, if(first_date < DATE '2023-01-01', 'train', 'test') AS split,
    reference IN (SELECT reference FROM {{module_reference_index}}) AS label
FROM {{dated_mentions}} ANTI JOIN module_catalogs USING (repo_id)
WHERE reference LIKE 'CVE-%'
GROUP BY reference
