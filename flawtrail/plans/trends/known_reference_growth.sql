WITH m AS (SELECT DISTINCT reference, date_trunc('month', exported_at)::DATE AS month FROM {{dated_mentions}}),
firsts AS (SELECT reference, min(month) AS month FROM m GROUP BY reference),
calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m)
SELECT month,
    (SELECT count(*) FROM m WHERE m.month = c.month) AS seen,
    (SELECT count(*) FROM firsts f WHERE f.month = c.month) AS fresh,
    (SELECT count(*) FROM firsts f WHERE f.month <= c.month) AS known
FROM calendar c
