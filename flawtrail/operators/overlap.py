"""Set overlap analysis: ID co-occurrence and similarity between repositories.

Sets are represented as one row per member throughout, so a large set is never collected in a single task.
Identical sets are deduplicated before pairs are generated, so duplicates add no work.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flawtrail.functions.ids import is_cve
from flawtrail.functions.paths import is_index_file
from flawtrail.operators.skew import first_per_key, join_skewed, number_rows_per_group
from flawtrail.session import get_shuffle_partitions
from flawtrail.storage import materialize

LOCATION_KEY = ["hash", "fpath"]
TILE_ROWS = 512


def get_location_references(findings: DataFrame) -> DataFrame:
    """Return the IDs per location (message or file change), deduplicated across forks and excluding index files."""
    return (
        findings.filter(~is_index_file("fpath"))
        .select(*LOCATION_KEY, "reference")
        .distinct()
    )


def _compute_set_signatures(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``size`` and an order-independent 128-bit ``signature`` of each group's set of references."""
    signature = "struct(bit_xor(xxhash64(1, reference)) AS low, bit_xor(xxhash64(2, reference)) AS high)"
    return members.groupBy(*keys).agg(
        F.count("*").alias("size"), F.expr(signature).alias("signature")
    )


def _tiled_self_join(
    df: DataFrame, group_col: str, size_col: str, member_col: str, tile_rows: int
) -> DataFrame:
    """Self-join each group, returning all row pairs as structs ``a`` and ``b`` for the caller to filter.

    Large groups are split into tiles of about ``tile_rows`` by ``tile_rows``, which are distributed across tasks.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_strips = f"ceil({size_col} / {tile_rows})"
    tile_key = [group_col, "strip_a", "strip_b"]

    def build_side(side: str, other_side: str) -> DataFrame:
        return df.selectExpr(
            group_col,
            f"struct({', '.join(df.columns)}) AS {side}",
            f"pmod(xxhash64({member_col}), {num_strips}) AS strip_{side}",
            f"explode(sequence(0L, {num_strips} - 1)) AS strip_{other_side}",
        ).repartition(num_partitions, *tile_key)

    return build_side("a", "b").join(build_side("b", "a"), tile_key).select("a", "b")


def _deduplicate_reference_sets(members: DataFrame) -> DataFrame:
    """Keep the first location's rows for each distinct set of two or more IDs, counting its locations in ``copies``."""
    multi_id_locations = _compute_set_signatures(members, LOCATION_KEY).filter(
        "size > 1"
    )
    distinct_sets = first_per_key(
        multi_id_locations, ["signature", "size"], LOCATION_KEY, copies=F.count("*")
    )
    return join_skewed(members, distinct_sets, LOCATION_KEY)


def co_mention_groups(findings: DataFrame) -> DataFrame:
    """Return one row per ID in each distinct co-mentioned set, a linear-size alternative to ``co_mention_pairs``.

    Each set is identified by its first location, and ``places`` counts all locations with that set.
    """
    distinct_sets = _deduplicate_reference_sets(
        materialize(get_location_references(findings))
    )
    return distinct_sets.selectExpr(
        *LOCATION_KEY, "reference", "size AS group_size", "copies AS places"
    )


def mirror_groups(members: DataFrame) -> DataFrame:
    """Group repositories with identical ID sets, given distinct (``repo_id``, ``reference``) rows.

    Returns one row per repository. ``mirror_id`` is the group's lowest ``repo_id`` and ``mirror_count`` is its size.
    """
    signatures = _compute_set_signatures(members, ["repo_id"])
    set_key = ["signature", "size"]
    groups = signatures.groupBy(*set_key).agg(
        F.min("repo_id").alias("mirror_id"), F.count("*").alias("mirror_count")
    )
    grouped = join_skewed(signatures, groups, set_key)
    return grouped.selectExpr(
        "repo_id", "size AS reference_count", "mirror_id", "mirror_count"
    )


def co_mention_pairs(findings: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Return the ID pairs that share a location, with their co-occurrence count and Jaccard index.

    Only pairs that appear in the result are generated. A set repeated across locations is expanded only once.
    """
    members = materialize(get_location_references(findings))
    set_members = _deduplicate_reference_sets(members).select(
        "signature", "size", "copies", "reference"
    )
    pairs = (
        _tiled_self_join(set_members, "signature", "size", "reference", tile_rows)
        .filter("a.reference < b.reference")
        .groupBy(
            F.col("a.reference").alias("reference_a"),
            F.col("b.reference").alias("reference_b"),
        )
        .agg(F.sum("a.copies").alias("together"))
    )
    location_counts = members.groupBy("reference").count()
    for side in "ab":
        side_counts = location_counts.selectExpr(
            f"reference AS reference_{side}", f"count AS places_{side}"
        )
        pairs = join_skewed(pairs, side_counts, [f"reference_{side}"])
    jaccard = "together / (places_a + places_b - together) AS jaccard"
    return pairs.selectExpr("reference_a", "reference_b", "together", jaccard)


def build_cve_alias_map(findings: DataFrame) -> DataFrame:
    """Map each non-CVE ID to its most likely CVE. Each location with exactly one CVE counts as one vote.

    Each window partition is bounded: it holds the IDs of one message or file change, from a single input row.
    """
    location_window = Window.partitionBy(*LOCATION_KEY)
    cve = F.when(is_cve("reference"), F.col("reference"))
    votes = (
        get_location_references(findings)
        .withColumns(
            {
                "cve": F.min(cve).over(location_window),
                "cves": F.count(cve).over(location_window),
            }
        )
        .filter("cves = 1 AND reference <> cve")
        .groupBy("reference", "cve")
        .agg(F.count("*").alias("votes"))
    )
    order = [-F.col("votes"), "cve"]
    best_matches = first_per_key(
        votes, ["reference"], order, candidates=F.count("*"), total=F.sum("votes")
    )
    return best_matches.selectExpr(
        "reference", "cve", "votes", "candidates", "votes / total AS confidence"
    )


def _find_similar_sets(
    members: DataFrame, threshold: Fraction, tile_rows: int
) -> DataFrame:
    """Find all set pairs in (``set_id``, ``size``, ``reference``) with a Jaccard index of at least ``threshold``.

    Uses prefix filtering (Bayardo et al. 2007; Xiao et al. 2008). With each set sorted rarest ID first, two
    similar sets must share an ID in their prefixes. Frequent IDs sort last and so generate no candidates,
    without causing false negatives. Candidates are then verified by computing their exact overlap.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def meets_threshold(overlap: str, size_sum: str) -> str:
        return f"({overlap}) * {numerator + denominator} >= ({size_sum}) * {numerator}"

    frequencies = members.groupBy("reference").agg(F.count("*").alias("holders"))
    # An ID that occurs in only one set cannot be shared. These IDs sort first, so only their count matters.
    shared_members = join_skewed(
        members, frequencies.filter("holders > 1"), ["reference"]
    )
    # Number in reverse order so that ``after`` is the count of members that follow each one.
    with_rarity = shared_members.withColumn("rarity", -F.col("holders"))
    ranked = number_rows_per_group(
        with_rarity, ["set_id"], ["rarity", "reference"], "after"
    )
    prefixes = materialize(
        ranked.filter(f"(after + 1) * {denominator} >= size * {numerator}").drop(
            "rarity", "holders"
        )
    )
    id_counts = (
        prefixes.groupBy("reference")
        .agg(F.count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    candidates = (
        _tiled_self_join(
            join_skewed(prefixes, id_counts, ["reference"]),
            "reference",
            "crowd",
            "set_id",
            tile_rows,
        )
        .filter("(a.size, a.set_id) < (b.size, b.set_id)")
        .filter(meets_threshold("least(a.after, b.after) + 1", "a.size + b.size"))
        .selectExpr(
            "a.set_id AS set_a", "b.set_id AS set_b", "a.size + b.size AS sizes"
        )
        .distinct()
    )
    smaller_set_members = join_skewed(
        candidates, members.selectExpr("set_id AS set_a", "reference"), ["set_a"]
    )
    return (
        join_skewed(
            smaller_set_members,
            members.selectExpr("set_id AS set_b", "reference"),
            ["set_b", "reference"],
        )
        .groupBy("set_a", "set_b", "sizes")
        .agg(F.count("*").alias("shared"))
        .filter(meets_threshold("shared", "sizes"))
        .selectExpr("set_a", "set_b", "shared", "shared / (sizes - shared) AS jaccard")
    )


def find_similar_sources(
    findings: DataFrame,
    min_jaccard: float = 0.5,
    min_references: int = 5,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find all repository pairs, such as mirrors, whose ID sets have a Jaccard index of at least ``min_jaccard``.

    Sets with fewer than ``min_references`` IDs are excluded because they are too small to compare meaningfully.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1.")
    members = materialize(findings.select("repo_id", "reference").distinct())
    repo_sets = mirror_groups(members).toDF("repo_id", "size", "set_id", "owners")
    repo_sets = materialize(repo_sets.filter(F.col("size") >= min_references))

    identical_pairs = (
        _tiled_self_join(
            repo_sets.filter("owners > 1"), "set_id", "owners", "repo_id", tile_rows
        )
        .filter("a.repo_id < b.repo_id")
        .selectExpr(
            "a.repo_id AS repo_a",
            "b.repo_id AS repo_b",
            "a.size AS shared",
            "1D AS jaccard",
        )
    )
    set_members = join_skewed(
        members, repo_sets.filter("repo_id = set_id"), ["repo_id"]
    )
    threshold = Fraction(min_jaccard).limit_denominator(10_000)
    similar_pairs = _find_similar_sets(
        set_members.select("set_id", "size", "reference"), threshold, tile_rows
    )
    for side in "ab":
        repo_lookup = repo_sets.selectExpr(
            f"set_id AS set_{side}", f"repo_id AS owner_{side}"
        )
        similar_pairs = join_skewed(similar_pairs, repo_lookup, [f"set_{side}"])
    ordered_repo_cols = [
        "least(owner_a, owner_b) AS repo_a",
        "greatest(owner_a, owner_b) AS repo_b",
    ]
    return identical_pairs.unionByName(
        similar_pairs.selectExpr(*ordered_repo_cols, "shared", "jaccard")
    )
