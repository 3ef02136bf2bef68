"""Queries on IDs mentioned in commits and the related code changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawtrail.functions.ids import WEAKNESS_CLASSES
from flawtrail.functions.paths import repo_id_path
from flawtrail.jobs import shards
from flawtrail.jobs.mention_index import read_findings
from flawtrail.jobs.publishing import publish_table
from flawtrail.operators import audits, diffs, index, mining
from flawtrail.sources.tables import read_table
from flawtrail.storage import create_scratch_folder


def extract_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw ID matches and their positions from commit messages and added lines."""
    return mining.extract_raw_matches(read_table(spark, data_dir, "commits"))


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ID variant with its normalized form and type."""
    return mining.count_id_variants(read_table(spark, data_dir, "commits"))


def commit_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized IDs that each commit mentions, with their locations."""
    return mining.mentions(read_findings(spark, data_dir))


def commit_id_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commit's ID lists, including IDs added in the code but absent from the message."""
    return mining.commit_id_sets(read_table(spark, data_dir, "commits"))


def custom_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract mentions of weakness classes (CWE) using a custom pattern."""
    cwe_findings = mining.findings(
        read_table(spark, data_dir, "commits"), WEAKNESS_CLASSES
    )
    return mining.mentions(cwe_findings).select("repo_id", "hash", "fpath", "reference")


def id_shard_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shard path for each mined or stored ID."""
    return index.build_shard_paths(
        read_findings(spark, data_dir), read_table(spark, data_dir, "stored_sightings")
    )


def repo_shard_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shard path for each repository's output."""
    shard_path = repo_id_path(F.col("repo_id")).alias("shard_path")
    return read_table(spark, data_dir, "repos").select(
        "repo_id", "clone_url", shard_path
    )


def write_sharded_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all mentions to a directory tree sharded by ID and return per-shard counts."""
    return shards.summarize_shards(
        shards.write_shards(
            commit_mentions(spark, data_dir), create_scratch_folder(spark)
        )
    )


def embedded_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ID matches embedded in longer words."""
    return audits.find_embedded_matches(read_table(spark, data_dir, "commits"))


def near_miss_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text that resembles an ID but does not match the ID grammar."""
    return audits.find_near_misses(read_table(spark, data_dir, "commits"))


def commit_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag commits whose timestamps, parents or authors could produce incorrect first sightings."""
    return audits.audit_export(read_table(spark, data_dir, "commits"))


def changed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write added and deleted lines as a long-format table."""
    lines = diffs.changed_lines(read_table(spark, data_dir, "commits"))
    return publish_table(lines, create_scratch_folder(spark), "changed_lines")


def file_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each file was first changed and when an ID was first added to it."""
    return diffs.file_first_seen(
        read_findings(spark, data_dir), read_table(spark, data_dir, "commits")
    )


def withdrawn_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs deleted from files and classify each deletion as a move, correction or removal."""
    return diffs.withdrawn_references(read_table(spark, data_dir, "commits"))


def backported_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that mention an ID and apply the same change as an earlier commit."""
    return diffs.backported_fixes(read_table(spark, data_dir, "commits"))
