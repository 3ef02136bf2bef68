WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY repo_id) AS size
    FROM (SELECT DISTINCT repo_id, reference FROM {{commit_mentions}})
    QUALIFY size >= 5
)
SELECT a.repo_id AS repo_a, b.repo_id AS repo_b, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.reference = b.reference AND a.repo_id < b.repo_id
GROUP BY a.repo_id, b.repo_id, a.size, b.size
HAVING jaccard >= 0.5
