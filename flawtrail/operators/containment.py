"""Find redundant sources: repositories whose IDs are a subset of another repository's."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.operators.overlap import mirror_groups
from flawtrail.operators.skew import first_per_key, join_skewed, number_rows_per_group
from flawtrail.storage import materialize

INITIAL_CANDIDATES = 8


def find_redundant_sources(
    findings: DataFrame, first_tries: int = INITIAL_CANDIDATES
) -> DataFrame:
    """Return each repository's ``mirror_groups`` row with ``covered_by``, the largest repository that has all its IDs.

    Ties go to the smallest id. ``is_kept`` flags repositories covered by themselves; together they mention every ID.
    """
    members = materialize(findings.select("repo_id", "reference").distinct())
    groups = materialize(mirror_groups(members))
    set_sizes = groups.filter("repo_id = mirror_id").selectExpr(
        "repo_id", "reference_count AS size"
    )
    supersets = _find_largest_supersets(
        join_skewed(members, set_sizes, ["repo_id"]), first_tries
    )
    coverage = join_skewed(
        groups, supersets.toDF("mirror_id", "cover"), ["mirror_id"], "left"
    )
    coverage = coverage.withColumn("covered_by", F.coalesce("cover", "mirror_id")).drop(
        "cover"
    )
    return coverage.withColumn("is_kept", F.col("covered_by") == F.col("repo_id"))


def _find_largest_supersets(members: DataFrame, batch_size: int) -> DataFrame:
    """Return (``repo_id``, ``cover``) for each distinct ID set that is a subset of another.

    The repositories that mention each ID are ranked by descending set size. A superset outranks its subset for every
    ID in the subset, so candidates come only from the ID where the subset ranks highest. They are checked in rank order
    in batches that grow 8x per pass, stopping at the first superset, so even sets of common IDs need few comparisons.
    """
    ranked = number_rows_per_group(
        members.withColumn("order", -F.col("size")),
        ["reference"],
        ["order", "repo_id"],
        "rank",
    )
    ranked = materialize(ranked.drop("order"))
    pending = materialize(
        first_per_key(ranked, ["repo_id"], ["rank", "reference"]).filter("rank > 0")
    )
    postings = ranked.selectExpr("reference", "rank AS tried", "repo_id AS cover")
    supersets = pending.selectExpr("repo_id", "repo_id AS cover").limit(0)
    offset = 0
    while not pending.isEmpty():
        ranks = f"explode(sequence({offset}L, least(rank, {offset + batch_size}) - 1)) AS tried"
        candidates = join_skewed(
            pending.selectExpr("repo_id", "reference", ranks),
            postings,
            ["reference", "tried"],
        )
        required_ids = join_skewed(ranked, candidates.drop("reference"), ["repo_id"])
        full_matches = (
            join_skewed(
                required_ids,
                postings.drop("tried"),
                ["cover", "reference"],
                "left_semi",
            )
            .groupBy("repo_id", "size", "tried", "cover")
            .count()
            .filter("count = size")
        )
        resolved = materialize(
            full_matches.groupBy("repo_id").agg(
                F.min_by("cover", "tried").alias("cover")
            )
        )
        supersets = supersets.union(resolved)
        offset = offset + batch_size
        batch_size = batch_size * 8
        pending = pending.filter(F.col("rank") > offset).join(
            resolved, "repo_id", "left_anti"
        )
    return supersets
