SELECT DISTINCT dense_rank() OVER (ORDER BY hash, fpath) AS place, reference
FROM {{commit_mentions}}
WHERE {{outside_index}}
