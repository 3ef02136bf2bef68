WITH starts AS (
    SELECT reference, min(committer_date)::DATE AS started,
        (SELECT max(fetched_at)::DATE FROM {{readable_catalogs}}) AS ended
    FROM {{dated_mentions}}
    WHERE reference LIKE 'CVE-%'
    GROUP BY reference
),
durations AS (
    SELECT unnest([year(started)::VARCHAR, 'all']) AS cohort, days_from_commit IS NOT NULL AS is_exploited,
        greatest(coalesce(days_from_commit, ended - started), 0)::INTEGER AS days
    FROM starts LEFT JOIN {{exploit_lag}} USING (reference)
    WHERE started <= ended
),
steps AS (
    SELECT cohort, days, (sum(count(*)) OVER (PARTITION BY cohort ORDER BY days DESC))::BIGINT AS at_risk,
        count(*) FILTER (is_exploited) AS exploited, count(*) FILTER (NOT is_exploited) AS censored
    FROM durations
    GROUP BY cohort, days
)
SELECT *, 1 - product(1 - exploited / at_risk) OVER (PARTITION BY cohort ORDER BY days) AS exploited_share
FROM steps
