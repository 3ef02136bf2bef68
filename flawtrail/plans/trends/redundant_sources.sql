WITH sets AS MATERIALIZED {{reference_sets}},
covers AS (
    SELECT own.repo_id, first(other.repo_id ORDER BY len(other.ids) DESC, other.repo_id) AS covered_by
    FROM sets own JOIN sets other ON list_has_all(other.ids, own.ids)
    GROUP BY own.repo_id
)
SELECT *, covered_by = repo_id AS is_kept FROM {{mirror_groups}} JOIN covers USING (repo_id)
