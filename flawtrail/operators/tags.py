"""Find first sightings and maintain the tag table, which maps each repository and ID to one commit."""

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.operators.skew import first_per_key, join_skewed

REPO_REFERENCE = ["repo_id", "reference"]
TAG_KEY = ["repo_id", "ref_name"]


class TagPolicy(Enum):
    """Conflict resolution policy for IDs in a batch that are already tagged."""

    KEEP_EXISTING = "keep_existing"
    LATEST_BATCH = "latest_batch"
    EARLIEST = "earliest"


def select_tags(git_refs: DataFrame) -> DataFrame:
    """Select the tags from a table of git refs as (``repo_id``, ``ref_name``, ``hash``)."""
    return git_refs.filter("ref_type = 'tag'").select(*TAG_KEY, "hash")


def first_sightings(findings: DataFrame) -> DataFrame:
    """Return the earliest-authored commit and the distinct commit count for each repository and ID.

    ``findings`` holds matches, mentions or sightings with an ``author_date``. Duplicates do not affect the result.
    """
    commits = findings.select(*REPO_REFERENCE, "hash", "author_date").distinct()
    return first_per_key(
        commits, REPO_REFERENCE, ["author_date", "hash"], commit_count=F.count("*")
    )


def get_first_mentions(findings: DataFrame, by: str = "commit_seq") -> DataFrame:
    """Return the first commit for each repository and ID, sorted on ``by`` (export order by default), then hash."""
    return first_per_key(
        findings.select(*REPO_REFERENCE, "hash", by), REPO_REFERENCE, [by, "hash"]
    )


def filter_untagged(references: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the rows whose ID is not yet tagged in their repository. Tag names are matched exactly."""
    return references.join(
        tags.selectExpr("repo_id", "ref_name AS reference"), REPO_REFERENCE, "left_anti"
    )


def merge_tags(new_tags: DataFrame, existing_tags: DataFrame) -> DataFrame:
    """Merge two tag tables, preferring ``new_tags`` when a tag is in both."""
    return new_tags.unionByName(existing_tags.join(new_tags, TAG_KEY, "left_anti"))


def upsert_tags(
    tags: DataFrame,
    findings: DataFrame,
    commits: DataFrame,
    policy: TagPolicy = TagPolicy.EARLIEST,
) -> DataFrame:
    """Upsert a batch into the tag table and return all tags with their ``old_hash`` and ``action``.

    The candidate for an ID is its earliest-authored commit in ``findings``. It never replaces an existing tag under
    ``KEEP_EXISTING`` and always does under ``LATEST_BATCH``. Under ``EARLIEST`` it does if it was authored before
    the tagged commit, whose date is looked up in ``commits``, so the result is independent of batch boundaries.
    """
    candidates = get_first_mentions(findings, by="author_date").selectExpr(
        "repo_id",
        "reference AS ref_name",
        "hash AS new_hash",
        "author_date AS new_date",
    )
    existing_tags = tags.withColumnRenamed("hash", "old_hash")
    if policy is TagPolicy.EARLIEST:
        author_dates = commits.selectExpr(
            "repo_id", "hash AS old_hash", "author_date AS old_date"
        ).distinct()
        existing_tags = join_skewed(
            existing_tags, author_dates, ["repo_id", "old_hash"], "left"
        )
        should_update = F.expr(
            "new_date < old_date OR (new_date = old_date AND new_hash < old_hash)"
        )
    elif policy is TagPolicy.LATEST_BATCH:
        should_update = F.expr("new_hash <> old_hash")
    else:
        should_update = F.lit(False)
    action = (
        F.when(F.isnull("old_hash"), "inserted")
        .when(should_update, "moved")
        .otherwise("kept")
    )
    return (
        existing_tags.join(candidates, TAG_KEY, "full")
        .withColumn("action", action)
        .withColumn("hash", F.expr("if(action = 'kept', old_hash, new_hash)"))
        .select(*tags.columns, "old_hash", "action")
    )
