SELECT repo_id, reference, first_listed_at, release_name, released_at,
    CASE
        WHEN released_at > first_listed_at THEN 'exploited_first'
        WHEN released_at IS NOT NULL THEN 'released_first'
        ELSE 'unreleased'
    END AS status,
    if(status = 'released_first', 0, released_at::DATE - first_listed_at::DATE)::INTEGER AS days_exposed
FROM {{first_release}} JOIN {{exploit_lag}} USING (reference)
