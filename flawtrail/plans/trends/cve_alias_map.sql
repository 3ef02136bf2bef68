WITH m AS {{place_members}},
voters AS (SELECT place, min(reference) AS cve FROM m WHERE reference LIKE 'CVE-%' GROUP BY place HAVING count(*) = 1),
tally AS (SELECT reference, cve, count(*) AS votes FROM m JOIN voters USING (place) WHERE reference <> cve GROUP BY ALL)
SELECT reference, first(cve ORDER BY votes DESC, cve) AS cve, max(votes) AS votes, count(*) AS candidates,
    max(votes) / sum(votes) AS confidence
FROM tally
GROUP BY reference
