"""Queries on text dumps of patch logs."""

from pyspark.sql import DataFrame, SparkSession

from flawtrail.jobs.patch_logs import mine_patch_logs
from flawtrail.jobs.publishing import publish_table
from flawtrail.operators import patch_log
from flawtrail.sources.tables import read_table
from flawtrail.storage import create_scratch_folder


def mine_patch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the patch log job: export the IDs in added lines, with each file's first-seen date."""
    return mine_patch_logs(
        read_table(spark, data_dir, "patch_logs"), create_scratch_folder(spark)
    )


def get_patch_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the chunks that the patch log job cannot mine, each with a rejection reason."""
    rejects = patch_log.rejected_pieces(read_table(spark, data_dir, "patch_logs"))
    return publish_table(rejects, create_scratch_folder(spark), "rejected_pieces").drop(
        "piece"
    )


def get_patch_log_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the commit headers in the patch logs into typed rows."""
    return patch_log.log_commits(read_table(spark, data_dir, "patch_logs"))


def patch_log_file_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract IDs from the patch logs and attribute each to the file it was added to."""
    return patch_log.extract_file_mentions(read_table(spark, data_dir, "patch_logs"))


def get_patch_log_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit in which each file first appears in its patch log."""
    return patch_log.get_file_creation_dates(read_table(spark, data_dir, "patch_logs"))
