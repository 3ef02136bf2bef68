"""Audits for the miner's false positives and negatives, and data quality checks on the export, tags and history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.functions.ids import (
    ID_LOOKALIKES,
    VULNERABILITY_IDS,
    extract_ids_with_context,
    is_id,
    normalize_id,
    respell_id,
)
from flawtrail.functions.text import evaluate_once
from flawtrail.operators.history import parse_stored_history
from flawtrail.operators.mining import (
    COMMIT_KEY,
    MENTION_KEY,
    occurrences,
    deduplicate_commit_matches,
    explode_search_texts,
)
from flawtrail.operators.skew import join_skewed
from flawtrail.operators.tags import REPO_REFERENCE, get_first_mentions, select_tags
from flawtrail.storage import materialize

# Row-level checks on each commit. Change types serve as a proxy for the diffs, which are never read.
_ROW_CHECKS = {
    "authored_after_commit": "author_date > committer_date",
    "unset_clock": "least(author_date, committer_date) < TIMESTAMP '1971-01-01T00:00:00Z'",
    "no_author": "coalesce(trim(author.email), '') = ''",
    "no_diff": "array_size(modifications.change_type) IS NULL",
}


def find_embedded_matches(commits: DataFrame) -> DataFrame:
    """Find IDs matched inside longer words, as in ``FORBID-12``, and flag those with no standalone match."""
    text = F.col("text")
    matches = (
        explode_search_texts(commits, *COMMIT_KEY)
        .filter(VULNERABILITY_IDS.may_occur_in(text))
        .select(
            "*", F.posexplode(extract_ids_with_context(text)).alias("match_no", "match")
        )
    )
    is_embedded = F.expr("match.before <> '' OR match.after <> '' AS is_embedded")
    return (
        deduplicate_commit_matches(
            matches, normalize_id(F.col("match.raw_id")).alias("reference"), is_embedded
        )
        .groupBy("reference")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if("is_embedded").alias("embedded"),
        )
        .filter("embedded > 0")
        .withColumn("only_embedded", F.expr("embedded = occurrences"))
    )


def find_near_misses(commits: DataFrame) -> DataFrame:
    """Count occurrences of ID-like strings that the ID pattern does not match."""
    unmatched = occurrences(commits, pattern=ID_LOOKALIKES).filter(
        ~VULNERABILITY_IDS.occurs_in(F.col("raw_id"))
    )
    return (
        deduplicate_commit_matches(unmatched, F.col("reference").alias("candidate"))
        .groupBy("candidate")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("hash").alias("commit_count"),
        )
    )


def audit_tags(
    findings: DataFrame, commits: DataFrame, git_refs: DataFrame
) -> DataFrame:
    """Check that each tag named after an ID points to the first commit that mentions that ID.

    ``status`` is ``dangling`` (no such commit), ``not_mentioned``, ``not_first`` or ``ok``.
    """
    ref_name = F.col("ref_name")
    tags = (
        select_tags(git_refs)
        .filter(is_id(ref_name))
        .withColumn("reference", normalize_id(ref_name))
    )
    mentions = materialize(
        findings.select(*COMMIT_KEY, "reference", "commit_seq").distinct()
    )
    lookups = [
        (commits.selectExpr(*COMMIT_KEY, "true AS present").distinct(), COMMIT_KEY),
        (
            mentions.selectExpr(*COMMIT_KEY, "reference", "true AS mentioned"),
            [*COMMIT_KEY, "reference"],
        ),
        (
            get_first_mentions(mentions).selectExpr(
                *REPO_REFERENCE, "hash AS expected_hash"
            ),
            REPO_REFERENCE,
        ),
    ]
    for lookup, join_keys in lookups:
        tags = join_skewed(tags, lookup, join_keys, "left")
    status = (
        "CASE WHEN present IS NULL THEN 'dangling' WHEN mentioned IS NULL THEN 'not_mentioned' "
        "WHEN hash <> expected_hash THEN 'not_first' ELSE 'ok' END AS status"
    )
    return tags.selectExpr(
        "repo_id", "ref_name", "reference", "hash", "expected_hash", status
    )


def reconcile_history(
    findings: DataFrame, commits: DataFrame, history: DataFrame
) -> DataFrame:
    """Reconcile the stored history with mentions freshly mined from all commits.

    A mention is ``confirmed`` (on both sides), ``missing`` (only mined), ``stale`` (only stored, though its commit
    was mined) or ``orphaned`` (its commit is no longer in the export).
    """
    mined = findings.selectExpr(*MENTION_KEY, "true AS mined")
    stored = parse_stored_history(history).filter(
        "hash IS NOT NULL AND reference IS NOT NULL"
    )
    combined = (
        mined.unionByName(stored.selectExpr(*MENTION_KEY, "false AS mined"))
        .groupBy(*MENTION_KEY)
        .agg(
            F.bool_or("mined").alias("mined"),
            F.expr("count_if(NOT mined) AS stored_copies"),
        )
    )
    commit_keys = commits.selectExpr(*COMMIT_KEY, "true AS present").distinct()
    status = (
        "CASE WHEN stored_copies = 0 THEN 'missing' WHEN mined THEN 'confirmed' "
        "WHEN present THEN 'stale' ELSE 'orphaned' END AS status"
    )
    return join_skewed(combined, commit_keys, COMMIT_KEY, "left").selectExpr(
        *MENTION_KEY, status, "stored_copies"
    )


def find_unnormalized_references(history: DataFrame) -> DataFrame:
    """Find stored references that are not normalized and therefore never merge with newly mined ones."""
    grouped = parse_stored_history(history).groupBy(
        F.col("reference").alias("stored_as")
    )
    return (
        grouped.agg(
            F.count("*").alias("records"),
            F.count_distinct("repo_id").alias("repo_count"),
        )
        .withColumn("reference", evaluate_once(respell_id(F.col("stored_as"))))
        .filter("reference <> stored_as")
        .select("stored_as", "reference", "records", "repo_count")
    )


def audit_export(commits: DataFrame) -> DataFrame:
    """Return one row per commit and ``problem``, covering timestamps, parents, author, diff and duplicate rows."""
    headers = materialize(
        commits.selectExpr(
            *COMMIT_KEY,
            "committer_date",
            "parents",
            *(f"{check} AS {name}" for name, check in _ROW_CHECKS.items()),
        )
        .groupBy(*COMMIT_KEY, "committer_date", "parents", *_ROW_CHECKS)
        .agg(F.expr("count(*) > 1 AS repeated"))
    )
    edges = headers.select(
        *COMMIT_KEY, "committer_date", F.explode("parents").alias("parent")
    )
    parents = headers.selectExpr(
        "repo_id", "hash AS parent", "committer_date AS parent_date"
    )
    parent_flags = join_skewed(
        edges.filter("parent IS NOT NULL"), parents, ["repo_id", "parent"], "left"
    ).selectExpr(
        *COMMIT_KEY,
        "parent_date IS NULL AS missing_parent",
        "committer_date < parent_date AS before_parent",
    )

    def unpivot_flags(flags: DataFrame) -> DataFrame:
        return (
            flags.unpivot(COMMIT_KEY, None, "problem", "applies")
            .filter("applies")
            .drop("applies")
        )

    return unpivot_flags(headers.drop("committer_date", "parents")).unionByName(
        unpivot_flags(parent_flags).distinct()
    )
