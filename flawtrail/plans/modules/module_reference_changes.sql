WITH c AS {{readable_catalogs}},
own AS (SELECT c.repo_id, catalog_no, module_key, reference FROM {{module_listings}} JOIN c USING (catalog_id)),
inherited AS (SELECT * REPLACE (catalog_no + 1 AS catalog_no) FROM own)
SELECT catalog_id, module_key, reference, repo_id, fetched_at, change
FROM (
    SELECT *, 'added' AS change FROM (FROM own EXCEPT FROM inherited)
    UNION ALL
    SELECT *, 'removed' FROM (FROM inherited EXCEPT FROM own)
) JOIN c USING (repo_id, catalog_no)
