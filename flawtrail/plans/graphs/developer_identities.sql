WITH RECURSIVE people AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY email = '', email, name) AS id, name, email
    FROM (
        SELECT DISTINCT coalesce(lower(trim(person.name, ' ')), '') AS name,
            coalesce(lower(trim(person.email, ' ')), '') AS email
        FROM (SELECT unnest([author, committer]) AS person FROM commits)
    )
    WHERE name || email <> ''
),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM people a JOIN people b USING (name) WHERE name <> ''
    UNION
    SELECT a.id, b.id FROM people a JOIN people b USING (email) WHERE email <> ''
),
closure AS (
    SELECT id, id AS member FROM people
    UNION
    SELECT id, b FROM closure JOIN links ON a = member
)
SELECT own.name, own.email, head.name AS person_name, head.email AS person_email, identities
FROM (SELECT id, min(member) AS head_id, count(*) AS identities FROM closure GROUP BY id)
JOIN people own USING (id)
JOIN people head ON head.id = head_id
