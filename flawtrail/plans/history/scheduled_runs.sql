WITH delivered AS (
    SELECT DISTINCT year(timezone('UTC', exported_at))::INTEGER AS delivery, repo_id, hash
    FROM commits SEMI JOIN repos USING (repo_id)
),
fresh AS (
    SELECT * FROM {{backfill_sightings}} JOIN delivered USING (repo_id, hash)
    ANTI JOIN scan_ledger USING (repo_id, hash)
),
-- Each sighting with the delivery that brought it, or none if it was stored before.
arrivals AS (
    SELECT DISTINCT ON {{sighting_identity}} repo_id, delivery
    FROM (FROM fresh UNION ALL BY NAME FROM {{source_records}})
    ORDER BY delivery NULLS FIRST
),
tag_moves AS (
    SELECT delivery, repo_id, hash,
        coalesce(lag(hash) OVER (PARTITION BY repo_id, reference ORDER BY delivery), first_hash) AS old_hash
    FROM (SELECT DISTINCT ON (delivery, repo_id, reference) * FROM fresh ORDER BY author_date, hash)
    LEFT JOIN (SELECT repo_id, ref_name AS reference, hash AS first_hash FROM git_refs WHERE ref_type = 'tag')
        USING (repo_id, reference)
),
counted AS (
    SELECT delivery, repo_id, 'skipped' AS kind FROM delivered SEMI JOIN scan_ledger USING (repo_id, hash)
    UNION ALL SELECT delivery, repo_id, 'processed' FROM delivered ANTI JOIN scan_ledger USING (repo_id, hash)
    UNION ALL SELECT delivery, repo_id, 'matched' FROM fresh GROUP BY delivery, repo_id, hash
    UNION ALL SELECT delivery, repo_id, 'new' FROM fresh
    UNION ALL SELECT delivery, repo_id, 'added' FROM arrivals WHERE delivery IS NOT NULL
    UNION ALL SELECT runs.delivery, repo_id, 'stored'
        FROM (SELECT DISTINCT delivery, repo_id FROM delivered) runs JOIN arrivals USING (repo_id)
        WHERE arrivals.delivery IS NULL OR arrivals.delivery <= runs.delivery
    UNION ALL SELECT delivery, repo_id, 'inserted' FROM tag_moves WHERE old_hash IS NULL
    UNION ALL SELECT delivery, repo_id, 'moved' FROM tag_moves WHERE old_hash <> hash
)
SELECT delivery, repo_id,
    count(*) FILTER (kind = 'skipped') AS commits_skipped,
    count(*) FILTER (kind = 'processed') AS commits_processed,
    count(*) FILTER (kind = 'matched') AS commits_matched,
    count(*) FILTER (kind = 'new') AS new_rows,
    count(*) FILTER (kind = 'added') AS rows_added,
    count(*) FILTER (kind = 'stored') AS stored_rows,
    count(*) FILTER (kind = 'inserted') AS tags_inserted,
    count(*) FILTER (kind = 'moved') AS tags_moved
FROM counted
GROUP BY delivery, repo_id
