"""Incrementally load commit exports and module catalogs into append-only tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawtrail.jobs.steps import run_concurrently
from flawtrail.operators.mining import COMMIT_KEY
from flawtrail.operators.skew import broadcast_if_small, deduplicate_by_key
from flawtrail.sinks.output_folder import OutputFolder
from flawtrail.sources.commit_files import read_commit_lines
from flawtrail.sources.schemas import COMMITS, MODULE_CATALOGS, REJECTED_LINES
from flawtrail.storage import materialize


def ingest_commit_files(
    spark: SparkSession, export_path: str, output_dir: str
) -> DataFrame:
    """Append commits from JSON Lines files to the table in ``output_dir``, and return the full table.

    Each run appends only the ``commits`` and ``rejected_lines`` that are not already stored, so loading is
    idempotent and stored diffs are never rewritten. Rejected lines keep their original text.
    """
    folder = OutputFolder(spark, output_dir)
    lines = materialize(read_commit_lines(spark, export_path))
    valid_commits = lines.filter("reason IS NULL").select("commit.*")
    copy_count = F.count("*").alias("copies")
    rejected = (
        lines.filter("reason IS NOT NULL")
        .groupBy("file_path", "line", "reason")
        .agg(copy_count)
    )
    new_commits = deduplicate_by_key(
        valid_commits, COMMIT_KEY, seen=read_ingested_commits(spark, output_dir)
    )
    new_rejects = rejected.join(
        rejected_lines(spark, output_dir), ["file_path", "line"], "left_anti"
    )
    with folder.new_run() as run:
        run_concurrently(
            spark,
            lambda: run.append_table("commits", new_commits),
            lambda: run.append_table("rejected_lines", new_rejects),
        )
    return read_ingested_commits(spark, output_dir)


def read_ingested_commits(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all ingested commits, one row per commit."""
    return OutputFolder(spark, output_dir).read_table("commits", COMMITS)


def rejected_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all rejected lines with their source file, rejection reason and number of ``copies`` in that file."""
    return OutputFolder(spark, output_dir).read_table("rejected_lines", REJECTED_LINES)


def add_catalogs(catalogs: DataFrame, output_dir: str) -> DataFrame:
    """Append catalogs with new IDs to ``module_catalogs`` in ``output_dir``, and return the full table."""
    folder = OutputFolder(catalogs.sparkSession, output_dir)
    existing_ids = folder.read_table("module_catalogs", MODULE_CATALOGS).select(
        "catalog_id"
    )
    new_catalogs = catalogs.join(
        broadcast_if_small(existing_ids), "catalog_id", "left_anti"
    )
    new_catalogs = deduplicate_by_key(
        new_catalogs.withColumn("page", F.xxhash64("json_text")), ["catalog_id", "page"]
    )
    with folder.new_run() as run:
        run.append_table("module_catalogs", new_catalogs.select(*MODULE_CATALOGS.names))
    return folder.read_table("module_catalogs", MODULE_CATALOGS)
