WITH weeks AS (
    SELECT reference, date_trunc('week', committer_date)::DATE AS week_start, count(DISTINCT hash) AS commit_count
    FROM {{dated_mentions}}
    GROUP BY ALL
)
SELECT w.reference, w.week_start, w.commit_count, coalesce(sum(e.commit_count), 0) / 12 AS baseline
FROM weeks w LEFT JOIN weeks e ON e.reference = w.reference AND w.week_start - e.week_start BETWEEN 7 AND 84
GROUP BY w.reference, w.week_start, w.commit_count
HAVING w.commit_count >= 3 AND w.commit_count >= 4 * baseline
