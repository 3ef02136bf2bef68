SELECT reftype,
    (row_number() OVER (PARTITION BY reftype ORDER BY sha256(hash || '|' || reference)))::INTEGER AS draw_no,
    hash, reference, count(*) OVER (PARTITION BY reftype) AS population, population / least(population, 20) AS weight
FROM (SELECT DISTINCT reftype, hash, reference FROM {{commit_mentions}})
QUALIFY draw_no <= 20
