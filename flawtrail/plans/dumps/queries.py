"""Queries that ingest raw git dumps."""

from pyspark.sql import DataFrame, SparkSession

from flawtrail.jobs import dumps
from flawtrail.sources.tables import read_table
from flawtrail.storage import create_scratch_folder


def parse_git_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw git log text into a commit table with authors, committers, hunks and branches derived from refs."""
    commits = dumps.load_dumps(
        read_table(spark, data_dir, "git_dumps"), create_scratch_folder(spark)
    )
    return commits.selectExpr("repo_id", "* EXCEPT (repo_id, data_source)")


def refresh_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh incrementally: load each dump, mine from the marker to HEAD, and merge the sightings into the history."""
    return dumps.refresh(
        read_table(spark, data_dir, "git_dumps"), create_scratch_folder(spark)
    )
