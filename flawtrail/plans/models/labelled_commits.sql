-- The rows that the silent-fix model scores, without the score.
SELECT hash,
    CASE WHEN label IS NULL THEN 'unlabelled' WHEN hash[1] BETWEEN '0' AND '3' THEN 'test' ELSE 'train' END AS split,
    label, hash IN (SELECT hash FROM {{commit_mentions}}) AS has_id
FROM (SELECT DISTINCT hash FROM commits)
LEFT JOIN (
    SELECT hash, nullif(avg(is_security_fix::INTEGER), 0.5) > 0.5 AS label
    FROM (SELECT DISTINCT * FROM commit_labels)
    GROUP BY hash
) USING (hash)
