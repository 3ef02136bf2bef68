WITH lists AS (
    SELECT hash, fpath, list(DISTINCT reference ORDER BY reference) AS ids
    FROM {{commit_mentions}}
    WHERE {{outside_index}}
    GROUP BY hash, fpath
)
SELECT hash, fpath, unnest(ids) AS reference, len(ids) AS group_size, places
FROM (
    SELECT *, count(*) OVER (PARTITION BY ids) AS places FROM lists WHERE len(ids) > 1
    QUALIFY row_number() OVER (PARTITION BY ids ORDER BY hash, fpath NULLS FIRST) = 1
)
