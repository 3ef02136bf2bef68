SELECT *, (first_listed_at::DATE - disclosed_at::DATE)::INTEGER AS days_from_disclosure,
    (first_listed_at::DATE - first_commit_at::DATE)::INTEGER AS days_from_commit
FROM (
    SELECT reference, min(fetched_at) AS first_listed_at, min(disclosure_date) AS disclosed_at
    FROM {{module_listings}}
    WHERE reference LIKE 'CVE-%'
    GROUP BY reference
)
LEFT JOIN (SELECT reference, min(committer_date) AS first_commit_at FROM {{dated_mentions}} GROUP BY reference)
    USING (reference)
