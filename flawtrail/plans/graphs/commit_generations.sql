WITH RECURSIVE links AS MATERIALIZED {{parent_links}},
depths AS (
    SELECT repo_id, hash, 0::BIGINT AS depth FROM commits c ANTI JOIN links l ON l.repo_id = c.repo_id AND child = hash
    UNION
    SELECT d.repo_id, child, depth + 1 FROM depths d JOIN links l ON l.repo_id = d.repo_id AND parent = hash
)
SELECT repo_id, hash, max(depth) AS generation FROM depths GROUP BY ALL
