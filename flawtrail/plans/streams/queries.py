"""Queries that run the streaming jobs by replaying stored tables in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from flawtrail.sources.tables import read_table, read_tables
from flawtrail.storage import create_scratch_folder
from flawtrail.streaming import catalogs, commits, dumps
from flawtrail.streaming.feeds import replay_table


def stream_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sightings as commit files arrive."""
    repos = read_table(spark, data_dir, "repos")
    return commits.stream_sightings(
        replay_table(spark, data_dir, "commits"), repos, create_scratch_folder(spark)
    )


def stream_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming commits into the stored history."""
    repos, stored = read_tables(spark, data_dir, "repos", "stored_sightings")
    return commits.stream_history(
        replay_table(spark, data_dir, "commits"),
        repos,
        create_scratch_folder(spark),
        stored,
    )


def stream_first_sighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the earliest sighting of each ID, handling out-of-order commits."""
    return commits.stream_first_sightings(
        replay_table(spark, data_dir, "commits"), create_scratch_folder(spark)
    )


def stream_new_reference_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a single alert when a repository mentions an ID that it has no tag for."""
    git_refs = read_table(spark, data_dir, "git_refs")
    return commits.stream_alerts(
        replay_table(spark, data_dir, "commits"), git_refs, create_scratch_folder(spark)
    )


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily mention counts per reference type, including late-arriving mentions."""
    return commits.stream_daily_counts(
        replay_table(spark, data_dir, "commits"), create_scratch_folder(spark)
    )


def stream_reference_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each ID's mentions into bursts of activity."""
    return commits.stream_bursts(
        replay_table(spark, data_dir, "commits"), create_scratch_folder(spark)
    )


def stream_current_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each source's current modules from a stream of full catalog snapshots."""
    return catalogs.stream_current_modules(
        replay_table(spark, data_dir, "module_catalogs"), create_scratch_folder(spark)
    )


def stream_commit_module_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a match when an ID from a commit appears in the same repository's catalog."""
    feeds = replay_table(spark, data_dir, "commits"), replay_table(
        spark, data_dir, "module_catalogs"
    )
    return catalogs.stream_module_matches(*feeds, create_scratch_folder(spark))


def stream_dump_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and mine git dump pages as they arrive, recording an ingestion receipt for each page."""
    return dumps.stream_dumps(
        replay_table(spark, data_dir, "git_dumps"), create_scratch_folder(spark)
    )
