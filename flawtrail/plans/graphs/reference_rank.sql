WITH RECURSIVE pairs AS (SELECT DISTINCT repo_id::VARCHAR AS repo, reference FROM {{commit_mentions}}),
edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY a) AS degree, count(DISTINCT a) OVER () AS nodes
    FROM (SELECT repo AS a, reference AS b FROM pairs UNION ALL SELECT reference, repo FROM pairs)
),
scores AS (
    SELECT DISTINCT a AS node, 1 / nodes AS score, 0 AS step FROM edges
    UNION ALL
    SELECT b, 0.15::DOUBLE / nodes + 0.85::DOUBLE * sum(score / degree), step + 1
    FROM scores JOIN edges ON a = node
    WHERE step < 20
    GROUP BY b, nodes, step
)
SELECT reference, score, count(*) AS repo_count FROM pairs JOIN scores ON node = reference AND step = 20 GROUP BY ALL
