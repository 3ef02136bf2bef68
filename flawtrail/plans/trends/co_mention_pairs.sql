WITH m AS (SELECT *, count(*) OVER (PARTITION BY reference) AS places FROM {{place_members}})
SELECT a.reference AS reference_a, b.reference AS reference_b, count(*) AS together,
    count(*) / (a.places + b.places - count(*)) AS jaccard
FROM m a JOIN m b ON a.place = b.place AND a.reference < b.reference
GROUP BY a.reference, b.reference, a.places, b.places
